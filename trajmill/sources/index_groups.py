"""Parser for index files (``.ndx``), in which each ``[ name ]`` header is followed by one group's atom ids."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajmill.functions.text import BLANK, LINE_END, LINE_START, strip
from trajmill.keys import SYSTEM
from trajmill.layout import INDEX_FILE
from trajmill.sources.text_files import get_latest_versions

_HEADER_PATTERN = rf"{BLANK}*+\[([^\r\n]*)\]{BLANK}*+{LINE_END}"
_ATOM_ID_PATTERN = r"(?<!\S)\d{1,18}+(?!\S)"


def read_groups(
    setup_files: DataFrame, group_numbers: Iterable[int] | None = None
) -> DataFrame:
    """Return one row per system, group and distinct atom id in the latest index file.

    Groups are numbered from 0 in header order, since names can repeat. If ``group_numbers``
    is given, the ids of the other groups (mostly solvent) are never tokenised.
    """
    files = get_latest_versions(
        setup_files.filter(F.col("file_name") == INDEX_FILE), SYSTEM
    )
    # Prepend a newline so that section 0 is always the text before the first header, even if there is none.
    sections = F.split(
        F.concat(F.lit("\n"), "content"), f"{LINE_START}(?={_HEADER_PATTERN})"
    )
    groups = files.select(*SYSTEM, F.posexplode(sections).alias("piece", "text"))
    groups = groups.filter(F.col("piece") > 0).withColumn(
        "group_no", F.col("piece") - 1
    )
    if group_numbers is not None:
        groups = groups.filter(F.col("group_no").isin(*group_numbers))
    tokens = F.regexp_extract_all(
        F.regexp_replace("text", r"\A[^\r\n]*+", ""), F.lit(_ATOM_ID_PATTERN), 0
    )
    return groups.withColumn(
        "group_name", strip(F.regexp_extract("text", rf"\A{_HEADER_PATTERN}", 1))
    ).select(
        *SYSTEM,
        "group_no",
        F.explode(F.array_distinct(tokens.cast("array<bigint>"))).alias("atom_id"),
        "group_name",
    )
