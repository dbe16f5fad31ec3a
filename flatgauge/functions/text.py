"""String helpers. Comparisons are always exact: sensitive to case, whitespace and Unicode normalisation form."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All characters with the Unicode property White_Space.
WHITE_SPACE = "".join(
    chr(code)
    for code in (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B))
    + (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def is_missing_token(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    return text.isin(*tokens)


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
