"""Decode solver console output, which arrives as raw bytes in UTF-8 or, from Chinese-locale hosts, in GBK."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajmill.keys import SYSTEM

_TRAILING_SPACE_PATTERN = r"(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"


def decode_lines(solver_logs: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with its ``encoding`` and decoded ``message``, stripped of trailing whitespace.

    Lines that are not valid UTF-8 are decoded as GBK, dropping any undecodable bytes.
    """
    raw_text = F.coalesce(F.col("raw_line").cast("string"), F.lit(""))
    is_utf8 = F.is_valid_utf8(raw_text)
    # Spark has no GBK decoder. Only the bytes of non-UTF-8 lines are sent to the pandas UDF.
    gbk_text = F.pandas_udf(_decode_gbk, "string")(F.when(~is_utf8, F.col("raw_line")))
    return solver_logs.select(
        "log_id",
        *SYSTEM,
        "job",
        "logged_at",
        F.when(is_utf8, "utf-8").otherwise("gbk").alias("encoding"),
        F.regexp_replace(
            F.coalesce(gbk_text, raw_text), _TRAILING_SPACE_PATTERN, ""
        ).alias("message"),
    )


def _decode_gbk(raw_lines: pd.Series) -> pd.Series:
    return raw_lines.map(
        lambda raw_line: raw_line.decode("gbk", "ignore"), na_action="ignore"
    )
