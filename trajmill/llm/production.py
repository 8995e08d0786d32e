"""Production settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trajmill.llm.mixing import WILDCARD, MixtureConfig

MIN_COSINE = 0.93
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Upsample curated domains and downsample web data. Wildcards cover all unlisted sources and languages.
MIXTURE_CONFIG = MixtureConfig(
    source_domains={
        **dict.fromkeys(["src1", "src2"], "encyclopedias"),
        **dict.fromkeys(["src3", "src4", "src5"], "books"),
        **dict.fromkeys(["src6", "src7", "src8", "src9"], "news"),
        WILDCARD: "web",
    },
    domain_weights={"web": 0.45, "encyclopedias": 0.2, "books": 0.2, "news": 0.15},
    lang_weights={"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16, WILDCARD: 0.02},
    corpus_share=0.8,
    max_epochs=2,
    seed=42,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the classifier; false for null ids."""
    return (F.crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier's training labels, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out(labels["doc_id"]))
