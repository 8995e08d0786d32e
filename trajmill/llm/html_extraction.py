"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier assigns each block its log-odds of being content, based on its text features and its page
region. The log-odds set the capacity of the block's edge from the source or to the sink. Smoothness edges between
blocks that are adjacent or close in the element tree penalize labelling them differently, so a short line in an
article is kept and a sentence in a menu is dropped. A maximum flow computation finds the optimal labels.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajmill.llm.batches import select_id_and_text, map_texts
from trajmill.llm.html_blocks import HEADING_TAGS, Block, Element, Page
from trajmill.llm.html_regions import Region, classify_block_regions
from trajmill.llm.logistic import fit_logistic_regression
from trajmill.llm.min_cut import solve_min_cut

# Default weights (log-odds per unit) for the features in ``_block_features``, before any training.
PRIOR_WEIGHTS = (-0.6, 1.2, -4.0, 1.0, 2.5, -3.0)
PRIOR_STRENGTH = 0.2
NOTICE_PHRASES = (
    "©",
    "advertisement",
    "all rights reserved",
    "cookies",
    "copyright",
    "privacy policy",
    "subscribe",
    "terms of use",
)

# The text feature log-odds are clipped to this magnitude before the log-odds of the block's region are added.
SHAPE_SCORE_LIMIT = 3.0
REGION_LOG_ODDS = {
    Region.CONTENT: 3.5,
    Region.BULK: 0.0,
    Region.BESIDE_BULK: -2.0,
    Region.BESIDE_CONTENT: -5.0,
    Region.FURNITURE: -12.0,
}

# Cut costs for adjacent blocks with the same parent, and for non-adjacent blocks with the same parent and tag.
NEIGHBOUR_COST, SIBLING_COST = 2.0, 1.0
CAPACITY_PER_LOG_ODDS = 16


def extract_main_text(
    pages: DataFrame,
    weights: tuple[float, ...] = PRIOR_WEIGHTS,
    passthrough_cols: tuple[str, ...] = ("page_id", "url"),
    html_col: str = "html",
) -> DataFrame:
    """Return each row's ``passthrough_cols`` unchanged, along with the ``text`` of the page's content blocks.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space. Null or empty
    pages and pages without content yield an empty string. Ties between labellings are broken in favour of less
    content. ``weights`` can be trained with :func:`fit_block_classifier`. No shuffle is required.
    """
    rows = pages.select(
        F.struct(*passthrough_cols).alias("carried"), pages[html_col].alias("html")
    )

    def extract_batch(texts: pa.Array) -> list[list[str]]:
        return [[extract_page_text(markup, weights) for markup in texts.to_pylist()]]

    return map_texts(
        select_id_and_text(rows, "carried", "html"), extract_batch, "text string"
    ).select("id.*", "text")


def fit_block_classifier(
    pages: DataFrame,
    html_col: str = "html",
    max_pages: int = 1000,
    max_blocks: int = 100,
) -> tuple[float, ...]:
    """Fit the block feature weights on blocks whose markup identifies them as content or boilerplate.

    The sample is limited to ``max_blocks`` such blocks from each of up to ``max_pages`` distinct pages, selected by
    hash. The weights are regularized towards ``PRIOR_WEIGHTS``, which are returned as is if either class is missing.
    """
    rows = select_id_and_text(
        pages.select(F.xxhash64(pages[html_col]).alias("lot"), pages[html_col]),
        "lot",
        html_col,
    )
    fraction = 2 * max_pages / max(1, pages.count())
    sample_df = (
        rows.filter(F.abs(F.col("id") / 2.0**63) <= fraction)
        .dropDuplicates(["id"])
        .orderBy("id")
        .limit(max_pages)
    )
    examples = map_texts(
        sample_df,
        partial(_sample_signed_features, max_blocks),
        "shapes array<array<double>>",
    ).toArrow()
    examples = np.array(
        [
            features
            for page_features in examples.sort_by("id")["shapes"].to_pylist()
            for features in page_features
        ]
    )

    is_content = examples.reshape(-1, len(PRIOR_WEIGHTS))[:, 0] > 0
    if is_content.all() or not is_content.any():
        return PRIOR_WEIGHTS
    sample_weights = np.where(
        is_content, 0.5 / is_content.sum(), 0.5 / (~is_content).sum()
    )
    return tuple(
        fit_logistic_regression(
            examples, sample_weights, np.array(PRIOR_WEIGHTS), PRIOR_STRENGTH
        ).tolist()
    )


def extract_page_text(markup: str, weights: tuple[float, ...] = PRIOR_WEIGHTS) -> str:
    """Extract the main text of a single page."""
    page = Page(markup)
    if not page.blocks:
        return ""
    feature_scores = np.clip(
        np.array([_block_features(block) for block in page.blocks]) @ weights,
        -SHAPE_SCORE_LIMIT,
        SHAPE_SCORE_LIMIT,
    )
    region_scores = [REGION_LOG_ODDS[region] for region in classify_block_regions(page)]
    unary_scores = (
        np.rint((feature_scores + region_scores) * CAPACITY_PER_LOG_ODDS)
        .astype(int)
        .tolist()
    )
    edges = [
        (u, v, round(cost * CAPACITY_PER_LOG_ODDS))
        for u, v, cost in _smoothness_edges(page.blocks)
    ]
    return " ".join(
        block.text
        for block, is_content in zip(page.blocks, solve_min_cut(unary_scores, edges))
        if is_content
    )


def _block_features(block: Block) -> list[float]:
    """Return the feature vector: intercept, log length, link density, and sentence-end, heading and notice flags."""
    text = block.text
    is_notice = len(text) < 300 and any(map(text.lower().__contains__, NOTICE_PHRASES))
    ends_sentence = text[-1] in '.!?"”。'
    is_heading = block.box.tag in HEADING_TAGS
    return [
        1.0,
        math.log(0.25 + len(text) / 80),
        block.link_share,
        ends_sentence,
        is_heading,
        is_notice,
    ]


def _sample_signed_features(
    max_blocks: int, texts: pa.Array
) -> list[list[list[list[float]]]]:
    """Return each page's features for evenly spaced content and boilerplate blocks, negated for boilerplate."""
    signs = {Region.CONTENT: 1.0, Region.FURNITURE: -1.0}
    examples = []
    for page in map(Page, texts.to_pylist()):
        labelled = [
            (block, signs[region])
            for block, region in zip(page.blocks, classify_block_regions(page))
            if region in signs
        ]
        labelled = labelled[:: len(labelled) // max_blocks + 1]
        examples.append(
            [
                [sign * value for value in _block_features(block)]
                for block, sign in labelled
            ]
        )
    return [examples]


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    for index, (block, next_block) in enumerate(pairwise(blocks)):
        yield index, index + 1, NEIGHBOUR_COST / _levels_to_common_ancestor(
            block.box, next_block.box
        ) ** 2
    last_index_by_key = {}
    for index, block in enumerate(blocks):
        key = (block.box.parent, block.box.tag)
        if last_index_by_key.get(key, index) < index - 1:
            yield last_index_by_key[key], index, SIBLING_COST
        last_index_by_key[key] = index


def _levels_to_common_ancestor(left: Element, right: Element) -> int:
    """Return the number of levels up to a common ancestor: 1 for siblings, 2 for a shared grandparent, at most 4."""
    left_ancestors, right_ancestors = {left}, {right}
    for levels in (1, 2, 3):
        left = left.parent or left
        right = right.parent or right
        left_ancestors.add(left)
        right_ancestors.add(right)
        if not left_ancestors.isdisjoint(right_ancestors):
            return levels
    return 4
