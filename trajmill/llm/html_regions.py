"""Classify each block into a page region based on its enclosing elements and nearby headings."""

import re
from collections import Counter
from enum import Enum, auto
from itertools import accumulate

from trajmill.llm.html_blocks import HEADING_TAGS, Element, Page, Role

# Headings of sections that follow an article, such as comments, in English, German, French and Spanish.
TRAILING_SECTION_HEADING = re.compile(r"""(?ix) \W* (?:
        (?:\d+\ |no\ |all\ |user\ |reader(?:s['’]?)?\ )?(?:comments?|kommentare?|commentaires?|comentarios?)
      | \d+\ (?:responses?|repl(?:y|ies))(?:\ to\ .*)?
      | (?:add|leave|post)\ a\ (?:comment|reply)
      | (?:more|related)\ (?:articles|news|posts|stories)
      | you\ (?:may|might)\ also\ like
    ) [\W\d]*""")

# A boilerplate element is treated as a content wrapper if it has this many times the prose outside all boilerplate.
WRAPPER_FACTOR = 4
# Minimum fractions of the prose (non-link text) required of explicitly marked content and of the fallback container.
MIN_CONTENT_FRACTION = 0.25
MIN_BULK_FRACTION = 2 / 3


class Region(Enum):
    """A block's page region. On pages with no marked content, the container with most prose (``BULK``) is used."""

    CONTENT = auto()
    BULK = auto()
    BESIDE_BULK = auto()
    BESIDE_CONTENT = auto()
    FURNITURE = auto()


def classify_block_regions(page: Page) -> list[Region]:
    """Return the region of each block. Content is defined by the strongest role with the title or enough prose."""
    roles = [
        Role.FURNITURE if is_trailing else role
        for role, is_trailing in zip(
            _resolve_inherited_roles(page), _flag_trailing_sections(page)
        )
    ]
    prose_by_role = Counter()
    for block, role in zip(page.blocks, roles):
        prose_by_role[role] += block.prose
    cumulative_prose = {
        role: sum(prose_by_role[other] for other in prose_by_role if other >= role)
        for role in Role
    }
    title_roles = {
        role
        for block, role in zip(page.blocks, roles)
        if block.box.tag == "h1" and role >= Role.MAIN
    }
    eligible_roles = {
        role
        for role in prose_by_role
        if cumulative_prose[role] >= MIN_CONTENT_FRACTION * cumulative_prose[Role.PLAIN]
    }
    if (content_role := max({Role.PLAIN} | title_roles | eligible_roles)) > Role.PLAIN:
        regions = [
            Region.CONTENT if role >= content_role else Region.BESIDE_CONTENT
            for role in roles
        ]
    else:
        bulk_range = _find_bulk_range(page, roles)
        regions = [
            Region.BULK if index in bulk_range else Region.BESIDE_BULK
            for index in range(len(roles))
        ]
    return [
        Region.FURNITURE if role < Role.PLAIN else region
        for role, region in zip(roles, regions)
    ]


def _resolve_inherited_roles(page: Page) -> list[Role]:
    """Return each block's inherited role: that of any enclosing boilerplate, otherwise the strongest enclosing role."""
    boilerplate = _find_innermost_boilerplate(page)
    wrappers = _find_content_wrappers(page, boilerplate)
    is_title = [
        block.box.tag == "h1"
        and _find_boilerplate_for_heading(block.box, boilerplate) in wrappers
        for block in page.blocks
    ]
    title_prefix_sums = [0, *accumulate(is_title)]
    articles = {
        element
        for element in page.elements
        if _is_article(element) and boilerplate[element] in wrappers
    }
    # If an article contains the title, the other articles are teasers or replies.
    articles = {
        article
        for article in articles
        if title_prefix_sums[article.stop] > title_prefix_sums[article.start]
    } or articles

    inherited: dict[Element | None, Role] = {None: Role.PLAIN}
    for element in page.elements:
        parent_role = inherited[element.parent]
        role = element.role
        if element in wrappers or role == Role.ARTICLE:
            role = Role.ARTICLE if element in articles else Role.PLAIN
        inherited[element] = (
            min(parent_role, role)
            if min(parent_role, role) < Role.PLAIN
            else max(parent_role, role)
        )
        if (
            element.tag in HEADING_TAGS
            and (header := boilerplate[element])
            and header.is_header
        ):
            # Unlike the site header, an article's own header contains its title.
            if inherited[header.parent] >= Role.MAIN or header.parent.role > Role.PLAIN:
                inherited[element] = inherited[header.parent]
    return [inherited[block.box] for block in page.blocks]


def _is_article(element: Element) -> bool:
    return element.role == Role.ARTICLE or element.tag == "article"


def _find_innermost_boilerplate(page: Page) -> dict[Element | None, Element | None]:
    boilerplate = {None: None}
    for element in page.elements:
        boilerplate[element] = (
            element if element.role < Role.PLAIN else boilerplate[element.parent]
        )
    return boilerplate


def _find_boilerplate_for_heading(
    heading: Element, boilerplate: dict
) -> Element | None:
    """Return the boilerplate element that a heading belongs to, if any, skipping a properly closed enclosing header."""
    container = boilerplate[heading]
    return (
        boilerplate[container.parent]
        if container and container.is_header and not container.is_unclosed
        else container
    )


def _find_content_wrappers(page: Page, boilerplate: dict) -> set[Element | None]:
    """Find apparent boilerplate that actually wraps the main text, such as a page-wide form or an unclosed menu.

    Wrappers enclose the ``main`` element and, further down the tree, an article with a title. Failing that, they
    enclose a title or a single article with far more prose than the rest of the page. The result always includes
    None, which represents the page itself.
    """
    prose_by_container = Counter()
    for block in page.blocks:
        prose_by_container[boilerplate[block.box]] += block.prose
    title_containers = {
        _find_boilerplate_for_heading(block.box, boilerplate)
        for block in page.blocks
        if block.box.tag == "h1"
    }
    n_articles = Counter(
        boilerplate[element] for element in page.elements if _is_article(element)
    )

    main = next(
        (element for element in page.elements if element.role == Role.MAIN),
        page.elements[0],
    )
    main_container = boilerplate[main]
    ambiguous = {main_container}
    candidates = [main_container]
    for element in page.elements:
        is_ambiguous = (
            element.role == Role.LIKELY_FURNITURE
            or element.role == Role.FURNITURE
            and element.is_unclosed
        )
        if (
            is_ambiguous
            and boilerplate[element.parent] in ambiguous
            and main.start <= element.start < main.stop
        ):
            ambiguous.add(element)
            if (
                element in title_containers
                or n_articles[element] == 1
                and not n_articles[main_container]
            ):
                candidates.append(element)

    def score_candidate(candidate: Element | None) -> tuple[bool, float]:
        return candidate in title_containers and n_articles[
            candidate
        ] > 0, prose_by_container[candidate] * (
            WRAPPER_FACTOR if candidate is main_container else 1
        )

    container = max(candidates, key=score_candidate)
    wrappers = {None}
    while container:
        wrappers.add(container)
        container = boilerplate[container.parent]
    return wrappers


def _flag_trailing_sections(page: Page) -> list[bool]:
    """Flag the blocks in sections such as "12 comments" that extend to the end of their containing element."""
    n_blocks = len(page.blocks)
    section_stops = [0] * n_blocks
    next_heading_index = dict.fromkeys(HEADING_TAGS, n_blocks)
    for index, block in reversed(list(enumerate(page.blocks))):
        if (heading_tag := block.box.tag) not in HEADING_TAGS:
            continue
        if heading_tag == "h1" or not TRAILING_SECTION_HEADING.fullmatch(block.text):
            next_heading_index[heading_tag] = index
            continue
        container = block.box
        while container.parent and container.stop - container.start == 1:
            container = container.parent
        if all(
            next_index >= container.stop
            for tag, next_index in next_heading_index.items()
            if tag <= heading_tag
        ):
            section_stops[index] = container.stop
    return [index < stop for index, stop in enumerate(accumulate(section_stops, max))]


def _find_bulk_range(page: Page, roles: list[Role]) -> range:
    """Return the block range of the smallest container with most of the non-boilerplate prose and the title, if any."""
    is_eligible = [role >= Role.PLAIN for role in roles]
    prose_prefix_sums = [
        0,
        *accumulate(
            block.prose * eligible for block, eligible in zip(page.blocks, is_eligible)
        ),
    ]
    title_indices = [
        index
        for index, block in enumerate(page.blocks)
        if block.box.tag == "h1" and is_eligible[index]
    ]
    spans = [
        range(element.start, element.stop)
        for element in page.elements
        if element.tag in ("div", "td")
        and prose_prefix_sums[element.stop] - prose_prefix_sums[element.start]
        >= MIN_BULK_FRACTION * prose_prefix_sums[-1]
    ]
    candidates = [
        span
        for span in spans
        if len(span) > 1 and (not title_indices or title_indices[-1] in span)
    ]
    return min(candidates, key=len, default=range(len(roles)))
