"""Parse series files (``.xvg``): ``#`` and ``@`` comment lines followed by whitespace-separated numbers.

A *point* is a line whose first two fields are numeric. A *bad* line is a non-comment line that has two or
more fields but is not a point. All other lines are skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajmill.functions.numeric import is_finite
from trajmill.functions.text import (
    BLANK,
    LINE_START,
    NUMBER,
    cast_number_token,
    split_lines,
    text_before,
)
from trajmill.keys import FILE
from trajmill.sources.text_files import get_latest_versions, explode_lines_in_chunks

_POINT_PATTERN = rf"{BLANK}*+{NUMBER}{BLANK}++{NUMBER}(?!\S)"
_BAD_LINE_PATTERN = rf"(?![#@])(?!{_POINT_PATTERN}){BLANK}*+\S++{BLANK}++\S"


def parse_points(files: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``keys``, ``line_no``, ``x`` and ``y`` for the points before each file's first bad line.

    Parsing is stateless, so ``files`` may be a streaming DataFrame.
    """
    return _points(
        explode_lines_in_chunks(files, keys, split_lines(_text_before_bad_line()))
    )


def read_series(xvg_files: DataFrame, *file_names: str) -> DataFrame:
    """Return the points from the latest version of each file, optionally filtered to ``file_names``."""
    selected_files = (
        xvg_files.filter(F.col("file_name").isin(*file_names))
        if file_names
        else xvg_files
    )
    return parse_points(get_latest_versions(selected_files, FILE), FILE)


def read_finite_series(xvg_files: DataFrame, *file_names: str) -> DataFrame:
    """Read points with :func:`read_series` and drop those containing NaN or infinite values."""
    return read_series(xvg_files, *file_names).filter(is_finite("x", "y"))


def salvage_series(xvg_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse files permissively and return (points, bad lines). ``recovered`` flags points after a bad line."""
    files = get_latest_versions(xvg_files, FILE).withColumn(
        "n_intact", F.array_size(split_lines(_text_before_bad_line()))
    )
    lines = explode_lines_in_chunks(files, [*FILE, "n_intact"], split_lines("content"))
    points = _points(lines).withColumn(
        "recovered", F.col("line_no") > F.col("n_intact")
    )
    bad_lines = lines.filter(F.col("line").rlike(rf"\A{_BAD_LINE_PATTERN}"))
    return points.drop("n_intact"), bad_lines.drop("n_intact")


def build_salvage_report(
    xvg_files: DataFrame, points: DataFrame, bad_lines: DataFrame
) -> DataFrame:
    """Summarize :func:`salvage_series` output per file, including how many points strict parsing would drop."""
    point_stats = points.groupBy(*FILE).agg(
        F.count("*").alias("n_points"), F.count_if("recovered").alias("n_recovered")
    )
    bad_line_stats = bad_lines.groupBy(*FILE).agg(
        F.count("*").alias("n_bad"),
        F.min("line_no").alias("first_bad_line"),
        F.min_by("line", "line_no").alias("first_bad_text"),
    )
    return (
        xvg_files.select(*FILE)
        .distinct()
        .join(point_stats, FILE, "left")
        .join(bad_line_stats, FILE, "left")
        .fillna(0, ["n_points", "n_bad", "n_recovered"])
        .select(
            *FILE,
            "n_points",
            "n_bad",
            "first_bad_line",
            "first_bad_text",
            "n_recovered",
        )
    )


def _text_before_bad_line() -> Column:
    return text_before("content", LINE_START + _BAD_LINE_PATTERN)


def _points(lines: DataFrame) -> DataFrame:
    point = F.struct(
        cast_number_token(F.regexp_extract("line", r"\A\s*+(\S++)", 1)).alias("x"),
        cast_number_token(F.regexp_extract("line", r"\A\s*+\S++\s++(\S++)", 1)).alias(
            "y"
        ),
    )
    # Unlike a projection, a generator blocks pushdown of filters on x and y, which would re-parse the line.
    return (
        lines.filter(F.col("line").rlike(rf"\A{_POINT_PATTERN}"))
        .select("*", F.inline(F.array(point)))
        .drop("line")
    )
