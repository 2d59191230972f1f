"""Regex matching on string columns, and normalization of headers into column names."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, regexp_substr

from tablestats.functions import ColumnOrName, as_column

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the pattern matches anywhere in the text, or false if the text is null."""
    return coalesce(as_column(text).rlike(pattern), lit(False))


def first_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the first match of the pattern, or null if there is none."""
    return regexp_substr(text, lit(pattern))


def all_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return all matches of the pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def snake_case(header: str) -> str:
    """Convert a header to snake case by word, acronym and number, e.g. `BsmtFinSF1` becomes `bsmt_fin_sf_1`.

    Accents are stripped first so that they don't split a word.
    """
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", header)
        if not unicodedata.combining(char)
    )
    return "_".join(_NAME_TOKEN_PATTERN.findall(unaccented)).lower()
