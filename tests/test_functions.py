from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setlist.functions import (
    filled,
    first_element_field,
    form_encode,
    list_to_text,
    loose_match_key,
    parse_list_cell,
    pluck_field,
    popularity_from_text,
    release_year,
)
from setlist.functions.text import from_json_whole


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_release_year_keeps_text_of_any_precision(spark):
    assert one(spark, release_year, "1999-05-17", "string") == "1999"
    assert one(spark, release_year, "2001-03", "string") == "2001"
    assert one(spark, release_year, "2004", "string") == "2004"
    assert one(spark, release_year, "", "string") == ""


def test_list_to_text_joins_in_order_and_defaults_to_empty(spark):
    assert one(spark, list_to_text, ["jazz", "ambient"], "array<string>") == "jazz, ambient"
    assert one(spark, list_to_text, [], "array<string>") == ""
    assert one(spark, list_to_text, None, "array<string>") == ""


def test_first_element_field_is_null_for_empty_list(spark):
    ddl = "array<struct<name:string>>"
    assert one(spark, lambda c: first_element_field(c, "name"), [("A",), ("B",)], ddl) == "A"
    assert one(spark, lambda c: first_element_field(c, "name"), [], ddl) is None


def test_pluck_field_defaults_null_names_and_lists(spark):
    ddl = "array<struct<name:string>>"
    assert one(spark, lambda c: pluck_field(c, "name"), [("A",), (None,), None], ddl) == ["A", "", ""]
    assert one(spark, lambda c: pluck_field(c, "name"), None, ddl) == []


def test_filled_treats_empty_as_missing_but_spaces_as_content(spark):
    assert one(spark, filled, "", "string") is False
    assert one(spark, filled, None, "string") is False
    assert one(spark, filled, "  ", "string") is True


def test_form_encode_is_html_form_encoding_applied_once(spark):
    assert one(spark, form_encode, 'a b%c*-_.~é"', "string") == "a+b%25c*-_.%7E%C3%A9%22"
    assert one(spark, form_encode, "", "string") == ""


def test_popularity_from_text(spark):
    cases = {" 42": 42, "042": 42, "7 ": 7, "100": 100, "1000": None, "42.0": None, "n/a": None, "": None}
    for text, expected in cases.items():
        assert one(spark, popularity_from_text, text, "string") == expected, text
    assert one(spark, popularity_from_text, None, "string") is None


def test_parse_list_cell_reads_json_and_legacy_text(spark):
    cases = {
        '["A", "O\'Hare"]': ["A", "O'Hare"],
        "['A', 'B, C']": ["A", "B, C"],
        "[\"O'Hare\", 'Say \"Hi\"']": ["O'Hare", 'Say "Hi"'],
        "['It\\'s \"both\"']": ['It\'s "both"'],
        "['back\\\\slash']": ["back\\slash"],
        "[]": [],
        "['Écho', 'はやか']": ["Écho", "はやか"],
    }
    for cell, expected in cases.items():
        assert one(spark, parse_list_cell, cell, "string") == expected, cell
    # malformed cells, made up for the test
    assert one(spark, parse_list_cell, "not a list", "string") is None
    assert one(spark, parse_list_cell, "['unterminated", "string") is None


def test_loose_match_key_ignores_case_accents_and_outer_space(spark):
    keys = [
        one(spark, loose_match_key, v, "string")
        for v in ["Écho Park", " echo park ", "ECHO PARK", "Echo  Park", "Straße"]
    ]
    assert keys[0] == keys[1] == keys[2] == "echo park"
    assert keys[3] != keys[0]
    assert keys[4] == "strasse"


def legacy_text(names):
    """The legacy list form: names in single quotes, or double quotes when a name holds a
    single quote and no double quote; backslash and the enclosing quote escaped."""

    def quoted(name):
        body = name.replace("\\", "\\\\")
        if "'" in name and '"' not in name:
            return '"' + body.replace('"', '\\"') + '"'
        return "'" + body.replace("'", "\\'") + "'"

    return "[" + ", ".join(quoted(n) for n in names) + "]"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.text(alphabet="a B'\"\\,é[]は", max_size=6), max_size=4), min_size=1, max_size=10))
def test_list_cells_parse_back_in_both_forms(spark, lists):
    import json

    rows = [(i, json.dumps(names, ensure_ascii=False), legacy_text(names)) for i, names in enumerate(lists)]
    df = spark.createDataFrame(rows, "k int, as_json string, legacy string")
    got = df.select("k", parse_list_cell("as_json").alias("j"), parse_list_cell("legacy").alias("l")).collect()
    for r in got:
        assert r["j"] == lists[r["k"]]
        assert r["l"] == lists[r["k"]]


def test_a_json_text_must_hold_one_value(spark):
    # Deliberately broken texts, made up for the test.
    texts = ['{"a": 1}', '{"a": 1} trailing', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '{"a": ', '{"a": "x", "b": "y"}', ""]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    parsed = [r["v"] for r in df.orderBy("k").select(from_json_whole("t", T.StructType().add("a", T.IntegerType()).add("b", T.StringType())).alias("v")).collect()]
    assert [None if v is None else tuple(v) for v in parsed] == [(1, None), None, None, None, None, (None, "y"), None]
    cells = spark.createDataFrame([("['A'] and ['B']",), ("['A', 'B']",)], "c string").select(parse_list_cell("c")).collect()
    assert [r[0] for r in cells] == [None, ["A", "B"]]
