"""Text expressions shared by the file readers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\f\r"

# Java regex fragments. Possessive quantifiers prevent backtracking, so matching takes linear time.
BLANK = r"[ \t\x0B\f]"
LINE_START = r"(?<![^\r\n])"
LINE_END = r"(?![^\r\n])"
NUMBER = (
    r"[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:nan|inf(?:inity)?+))"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace (``trim`` only removes spaces)."""
    return F.btrim(text, F.lit(ASCII_SPACE))


def split_lines(text: Column | str) -> Column:
    """Split text on LF, CRLF or CR line endings."""
    return F.split(text, r"\r\n?|\n")


def split_commas(line: Column | str) -> Column:
    """Split a line on commas and strip each field. Does not handle CSV quoting."""
    return F.transform(F.split(line, ","), strip)


def text_before(text: Column | str, pattern: str) -> Column:
    """Return the text before the first match of a non-empty ``pattern``, or the full text if there is no match."""
    return F.split(text, pattern, 2)[0]


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring ASCII case."""
    return text.rlike(
        "(?i)" + "".join(char if char.isalnum() else "\\" + char for char in substring)
    )


def cast_number_token(token: Column) -> Column:
    """Cast a token known to match ``NUMBER`` to double. The fallback handles signed NaN, which Spark's cast rejects."""
    return F.coalesce(token.try_cast("double"), F.lit(float("nan")))


def try_parse_number(token: Column) -> Column:
    """Parse a decimal, nan or inf token, or return null. A plain cast would also accept '1.0d' and '0x1p3'."""
    return F.when(token.rlike(rf"\A{NUMBER}\z"), cast_number_token(token))
