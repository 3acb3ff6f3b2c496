"""Column expressions shared by the jobs. All are built-in Spark expressions except
``loose_match_key``, a vectorized pandas UDF for Unicode folding that Spark lacks."""

from setlist.functions.text import (
    filled,
    first_element_field,
    form_encode,
    list_cell_text,
    list_to_text,
    loose_match_key,
    parse_list_cell,
    pluck_field,
    popularity_from_text,
    release_year,
    text_or_empty,
    url_value,
)

__all__ = [
    "filled",
    "first_element_field",
    "form_encode",
    "list_cell_text",
    "list_to_text",
    "loose_match_key",
    "parse_list_cell",
    "pluck_field",
    "popularity_from_text",
    "release_year",
    "text_or_empty",
    "url_value",
]
