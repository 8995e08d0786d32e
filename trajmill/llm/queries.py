"""Named queries, ``(spark, data_dir) -> DataFrame``, that run each operator on a full table in a corpus directory.

The queries return digests and summaries for easy comparison. Call the operators directly for spans, ids and texts.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trajmill.llm import bpe, production
from trajmill.llm.bpe_tokenizer import BpeTokenizer, get_tokenizer_path
from trajmill.llm.embedding_dedup import find_embedding_duplicates
from trajmill.llm.exact_dedup import find_exact_duplicates
from trajmill.llm.html_extraction import extract_main_text, fit_block_classifier
from trajmill.llm.license_scan import scan_licenses
from trajmill.llm.mixing import mix_sources, word_count
from trajmill.llm.production import read_table
from trajmill.llm.quality import score_quality
from trajmill.llm.simhash import simhash_duplicates
from trajmill.llm.token_counts import count_tokens


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction from a model trained without the holdout labels."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"),
        production.read_training_labels(spark, data_dir),
    )
    held_out = production.is_held_out(F.col("doc_id")).alias("held_out")
    return scored.select(
        "doc_id",
        held_out,
        "score",
        F.col("accepted").cast("int").alias("predicted"),
        "strength",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's duplicate group and its number of near duplicates with the same label."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"),
        production.MIN_COSINE,
        group_col="label",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture manifest, with one row per sampled document and epoch."""
    mixed = mix_sources(
        read_table(spark, data_dir, "documents"), production.MIXTURE_CONFIG
    )
    domain = production.MIXTURE_CONFIG.domain(F.col("source")).alias("domain")
    return mixed.select(
        "doc_id",
        "epoch",
        domain,
        "lang",
        "source",
        word_count("text").alias("n_tokens"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer = BpeTokenizer(get_tokenizer_path(production.ENCODING_TOKENIZER))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(production.COUNTING_TOKENIZER),
    )
    return counts.withColumn(
        "over_limit", F.col("n_tokens") > production.CONTEXT_TOKENS
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page with boilerplate removed."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest document id in its near-duplicate group."""
    groups = simhash_duplicates(
        read_table(spark, data_dir, "documents"),
        shingle_words=production.SHINGLE_WORDS,
        max_distance=production.MAX_HAMMING_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions the three most common licenses, and the labels of all licenses found."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(
        read_table(spark, data_dir, "documents"), production.LICENSE_PHRASES
    ).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "detections.label")).alias("labels"),
        "score",
    )


def sql_statement(name: str) -> str:
    """Read the DuckDB statement ``<name>.sql`` for a query that can be expressed entirely in SQL."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
