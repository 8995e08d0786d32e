"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory. All but the last return rows of
``docs`` with every input column preserved, regardless of its name. Rows are not dropped for having a null ``doc_id``,
but deduplication prefers a duplicate with a non-null id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajmill.llm import bpe, production
from trajmill.llm.bpe_tokenizer import BpeTokenizer, get_tokenizer_path
from trajmill.llm.exact_dedup import find_exact_duplicates
from trajmill.llm.mixing import mix_sources
from trajmill.llm.quality import score_quality
from trajmill.llm.rows import filter_by_doc_keys, with_unique_doc_id
from trajmill.llm.simhash import simhash_duplicates
from trajmill.scratch import materialize, working_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects, including texts with no words. Duplicate rows get the same result."""
    scores_df = score_quality(
        with_unique_doc_id(docs),
        production.read_training_labels(spark, sf_dir),
        id_field="id",
    )
    return filter_by_doc_keys(docs, scores_df.filter("accepted"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the lowest id. Null text is treated as empty."""
    groups_df = find_exact_duplicates(with_unique_doc_id(docs))
    return filter_by_doc_keys(
        docs, groups_df.filter(F.col("doc_id") == F.col("keep_id")), once=True
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per SimHash near-duplicate group. Texts with no words form a single group."""
    groups_df = simhash_duplicates(
        with_unique_doc_id(docs),
        shingle_words=production.SHINGLE_WORDS,
        max_distance=production.MAX_HAMMING_DISTANCE,
    )
    return filter_by_doc_keys(docs, groups_df.filter("kept"), once=True)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each row once per epoch that samples it, possibly never. A null language or source is its own category."""
    return mix_sources(docs, production.MIXTURE_CONFIG, epoch_col=None)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates. Return ``doc_id``, token ``ids``, ``decoded`` text and ``n_tokens``."""
    tokenizer = BpeTokenizer(get_tokenizer_path(production.ENCODING_TOKENIZER))
    return bpe.round_trip(docs, tokenizer).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory.

    Intermediate outputs are cleaned up; only the final output remains when this returns.
    """
    docs = production.read_table(spark, sf_dir, "documents")
    with working_scope() as pipeline_outputs:
        for _, stage in STAGES:
            with working_scope() as stage_outputs:
                docs = materialize(stage(spark, docs, sf_dir))
                stage_outputs.append(docs)
        pipeline_outputs.append(docs)
    return docs
