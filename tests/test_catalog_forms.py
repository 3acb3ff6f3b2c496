"""The compact catalog and the field profile."""

import json
import os

import pytest

from setlist.plans import catalog, compact_catalog, field_profile
from setlist.session import materialize
from setlist.sources.store import ParquetStore
from tests.fixtures import responses
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_compact_catalog_equals_its_sql_and_expands_to_the_wide_one(spark, data_root, scratch, dataset):
    folder = os.path.join(data_root, dataset)
    links = compact_catalog.compact_catalog_write(spark, folder, scratch)
    assert_same_rows(links, duckdb_rows(compact_catalog.COMPACT_CATALOG_WRITE_SQL, folder))
    assert_same_rows(compact_catalog.expand(ParquetStore(spark, scratch)), [tuple(r) for r in catalog.wide_catalog(spark, folder).collect()])


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_field_profile_equals_its_sql(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    assert_same_rows(field_profile.response_field_profile(spark, folder), duckdb_rows(field_profile.RESPONSE_FIELD_PROFILE_SQL, folder))


def test_new_fields_and_changed_types_show_up(spark):
    body = lambda **item: json.dumps({"artists": {"items": [{"id": "a", **item}], "total": 1}})
    landed = [(1, "artist", 200, body(popularity=5, external_urls={"web": "w"})), (2, "artist", 200, body(popularity="5", mood={"score": [0.5, None]}))]
    found = {(r["path"], r["json_type"]): (r["occurrences"], r["declared"]) for r in field_profile.field_profile(responses(spark, landed + landed[:1])).collect()}
    start = "artists.items[]"
    assert found == {
        ("artists", "object"): (2, True), ("artists.items", "array"): (2, True), (start, "object"): (2, True), ("artists.total", "number"): (2, True),
        (start + ".id", "string"): (2, True), (start + ".popularity", "number"): (1, True), (start + ".popularity", "string"): (1, True),
        (start + ".external_urls", "object"): (1, True), (start + ".external_urls.web", "string"): (1, True),
        (start + ".mood", "object"): (1, False), (start + ".mood.score", "array"): (1, False),
        (start + ".mood.score[]", "number"): (1, False), (start + ".mood.score[]", "null"): (1, False),
    }


def test_field_profile_keeps_no_values_and_reads_any_depth(spark, monkeypatch):
    # Bodies made up for the test: deep and empty values, a dotted key, a repeated key, one id with two bodies.
    deep = '{"artists": {"a": {"b": [[{"c": null}], []]}, "a.b": [1, "x", 2.5], "d": {}, "": {"e": true}}}'
    rows = [(1, "artist", 200, deep), (1, "artist", 200, deep, 0), (1, "artist", 200, deep.replace("2.5", "3")), (2, "artist", 200, '{"artists": {"f": 1, "f": 2}}')]
    landed = responses(spark, [*rows, (3, "artist", 200, '{"artists": {}}', 1), (4, "artist", 200, None), (5, "artist", 500, deep), (6, "artist", 200, deep[:30])])
    kept = []
    monkeypatch.setattr(field_profile, "materialize", lambda df: kept.append(df.columns) or materialize(df))
    got = sorted(map(tuple, field_profile.field_profile(landed).collect()), key=str)
    assert len(kept) == 1 and not {"value", "body"} & {*kept[0]}
    assert {r[1:5] for r in got} == {
        ("artists", "object", 3, 2), ("artists.a", "object", 2, 1), ("artists.a.b", "array", 4, 1), ("artists.a.b[]", "array", 4, 1),
        ("artists.a.b[]", "number", 4, 1), ("artists.a.b[]", "string", 2, 1), ("artists.a.b[][]", "object", 2, 1),
        ("artists.a.b[][].c", "null", 2, 1), ("artists.d", "object", 2, 1), ("artists.", "object", 2, 1), ("artists..e", "boolean", 2, 1),
    }
    assert sorted(map(tuple, field_profile.field_profile(landed, levels=2).collect()), key=str) == got
