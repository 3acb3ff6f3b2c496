"""Scalar column functions over text, lists and nested values."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(c: ColumnOrName) -> Column:
    """The text, or '' when it is missing or null."""
    return F.coalesce(_col(c), F.lit(""))


def filled(c: ColumnOrName) -> Column:
    """True when the value is present and, for text, not ''. White space counts as content."""
    c = _col(c)
    return c.isNotNull() & (c.cast("string") != F.lit(""))


def release_year(c: ColumnOrName) -> Column:
    """Year text of a partial date (``yyyy-MM-dd``, ``yyyy-MM`` or ``yyyy``): its first four characters."""
    return F.substring(_col(c), 1, 4)


def list_to_text(c: ColumnOrName, sep: str = ", ") -> Column:
    """Join a list of strings in order; a missing, null or empty list gives ''."""
    return F.coalesce(F.array_join(_col(c), sep), F.lit(""))


def first_element_field(c: ColumnOrName, field: str) -> Column:
    """One field of a list's first element; null for a missing or empty list."""
    return F.get(_col(c), 0).getField(field)


def pluck_field(c: ColumnOrName, field: str, default: str = "") -> Column:
    """One field of every element, in order; a null field (or element) gives ``default``.

    A missing or null list gives an empty list.
    """
    plucked = F.transform(_col(c), lambda x: F.coalesce(x.getField(field), F.lit(default)))
    return F.coalesce(plucked, F.array().cast("array<string>"))


def url_value(urls: ColumnOrName, provider: str = "web") -> Column:
    """The provider's URL from an ``external_urls`` map, '' when absent."""
    return text_or_empty(F.try_element_at(_col(urls), F.lit(provider)))


def form_encode(c: ColumnOrName) -> Column:
    """HTML form encoding over UTF-8 bytes: letters, digits and ``-_.*`` stay, space is ``+``,
    every other byte ``%XX`` in upper-case hex. Applied exactly once."""
    return F.url_encode(_col(c))


def popularity_from_text(c: ColumnOrName) -> Column:
    """Popularity exported as text: one to three decimal digits after trimming white space
    at both ends give that number; anything else gives null."""
    digits = F.regexp_extract(_col(c), r"(?U)^\s*([0-9]{1,3})\s*$", 1)
    return F.when(digits != "", digits.cast("int"))


# JSON reader options that also accept the legacy single-quoted list text, where a
# backslash escapes the enclosing quote and itself.
_LIST_CELL_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
    "mode": "PERMISSIVE",
}


def from_json_whole(c: ColumnOrName, schema: T.DataType, options: dict[str, str] | None = None) -> Column:
    """``from_json`` of a text that must hold exactly one JSON value; null if anything follows it.

    ``from_json`` stops after the first value. Read as the only element of an array, a value with
    text, or another value, behind it does not parse. The text is parsed once."""
    values = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), T.ArrayType(schema), options or {})
    return F.get(F.transform(F.array(values), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0)))), F.lit(0))


def list_cell_text(c: ColumnOrName) -> Column:
    """Render a list of strings as one CSV cell: a JSON array."""
    return F.to_json(_col(c))


def parse_list_cell(c: ColumnOrName) -> Column:
    """Parse a list stored in one text cell, written either as a JSON array or as the
    legacy single-quoted list text (``['A', "O'B"]``). A cell that does not parse gives null."""
    c = _col(c)
    trimmed = F.trim(c)
    looks_like_list = trimmed.startswith("[") & trimmed.endswith("]")
    return F.when(looks_like_list, from_json_whole(c, T.ArrayType(T.StringType()), _LIST_CELL_OPTIONS))


def loose_match_key(c: ColumnOrName) -> Column:
    """Matching key that ignores case, accents and surrounding white space: trimmed at both
    ends, fully case-folded, canonically decomposed, with combining marks removed. Inner
    white space is kept. Runs as an Arrow-batched pandas UDF (Spark has no built-in Unicode
    normalization); the function is defined here so it ships to executors by value."""

    def fold(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text.strip().casefold())
        return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))

    @pandas_udf(StringType())
    def loose_key(texts: pd.Series) -> pd.Series:
        return texts.map(fold, na_action="ignore")

    return loose_key(_col(c))
