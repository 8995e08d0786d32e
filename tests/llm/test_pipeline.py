"""Test each corpus pipeline stage on synthetic and edge-case rows, and the full pipeline end to end."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, prose
from trajmill.llm import production, queries
from trajmill.llm.bpe_tokenizer import get_tokenizer_path

CLEAN_ROWS = [(n, prose(n, 3 + n % 100), "en", "src1") for n in range(100, 200)]
# Text deliberately corrupted with all caps and excess punctuation.
LOW_QUALITY_ROWS = [
    (n, prose(n).upper().replace(" ", "!! "), "en", None) for n in range(200, 230)
]
ORIGINAL = (300, prose(300, 5000), None, "src3")
EXACT_DUPLICATE = (301, ORIGINAL[1].replace(". ", ".\n\n"), "de", "src3")
NEAR_DUPLICATE = (302, ORIGINAL[1] + " Postscript.", "de", "src3")
ROWS = [
    *CLEAN_ROWS,
    *LOW_QUALITY_ROWS,
    ORIGINAL,
    EXACT_DUPLICATE,
    NEAR_DUPLICATE,
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    labelled_ids = range(100, 230, 2)
    labels = pa.table(
        {"doc_id": labelled_ids, "quality": [int(n < 200) for n in labelled_ids]}
    )
    pq.write_table(labels, output_dir / "labels.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.filter_quality, [*LOW_QUALITY_ROWS, *EDGE_CASE_ROWS[:3]]),
        (
            corpus_pipeline.drop_exact_copies,
            [EXACT_DUPLICATE, EDGE_CASE_ROWS[1], EDGE_CASE_ROWS[4], EDGE_CASE_ROWS[-1]],
        ),
        (
            corpus_pipeline.drop_near_copies,
            [
                EXACT_DUPLICATE,
                NEAR_DUPLICATE,
                *EDGE_CASE_ROWS[1:3],
                EDGE_CASE_ROWS[4],
                EDGE_CASE_ROWS[-1],
            ],
        ),
    ],
    ids=["quality", "exact", "near"],
)
def test_filter_stage_drops_expected_rows_and_preserves_the_rest(
    spark, corpus_dir, stage, dropped
):
    expected_rows = list(ROWS)
    for row in dropped:
        expected_rows.remove(row)
    result_df = stage(spark, documents(spark, ROWS), corpus_dir)
    expected_df = documents(spark, expected_rows)
    assert result_df.dtypes == expected_df.dtypes
    assert sorted_rows(result_df.select("doc_id")) == sorted_rows(
        expected_df.select("doc_id")
    )
    assert sorted_rows(result_df) == sorted_rows(expected_df)


def test_mixing_samples_input_rows_and_encoding_returns_one_row_per_input(
    spark, corpus_dir
):
    docs = documents(spark, ROWS)
    mixed_df = corpus_pipeline.mix_to_weights(spark, docs, corpus_dir)
    assert mixed_df.dtypes == docs.dtypes and set(sorted_rows(mixed_df)) <= set(
        sorted_rows(docs)
    )
    assert mixed_df.filter("source = 'src1'").count() == 2 * len(CLEAN_ROWS)
    assert sorted_rows(
        corpus_pipeline.encode_tokens(spark, docs, corpus_dir).select("doc_id")
    ) == sorted_rows(docs.select("doc_id"))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, corpus_dir, name, stage):
    assert stage(spark, documents(spark, []), corpus_dir).isEmpty()


def test_pipeline_encodes_only_accepted_deduplicated_documents(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    }
    accepted_ids = {
        row.doc_id
        for row in queries.quality_scores(spark, data_dir)
        .filter("predicted = 1")
        .collect()
    }
    output_ids = {row.doc_id for row in rows}
    assert output_ids <= accepted_ids and len(texts) / 2 < len(output_ids) < len(rows)
    assert len({" ".join(texts[doc_id].split()) for doc_id in output_ids}) == len(
        output_ids
    )
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        get_tokenizer_path(production.ENCODING_TOKENIZER)
    )
    assert all(
        row.ids == reference_tokenizer.encode(texts[row.doc_id]).ids for row in rows
    )
