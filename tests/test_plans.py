"""Shape of the physical plans: no nested-loop or cartesian joins, no row-at-a-time Python,
filters and column pruning pushed to the Parquet scans."""

import os

import pytest

from setlist.operators import quality, star
from setlist.plans import artist_star, catalog, checks, extract
from setlist.schemas import DIM_ARTIST, DIM_GENRE


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    extract.track_hits,
    extract.response_items,
    catalog.artist_tracks_credited,
    catalog.wide_catalog,
    checks.next_page_requests,
    checks.request_outcomes,
    artist_star.artist_star_build,
    artist_star.changed_artists,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_nested_loops_or_row_udfs(spark, data_root, query):
    text = plan(query(spark, os.path.join(data_root, "sf0.001")))
    for operator in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython"):
        assert operator not in text


def test_kind_and_status_filters_reach_the_scan(spark, data_root):
    text = plan(extract.artist_hits(spark, os.path.join(data_root, "sf0.001")))
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(kind,artist)" in pushed and "EqualTo(http_status,200)" in pushed
    assert "ReadSchema: struct<response_id:bigint,kind:string,http_status:int,body:string>" in text
    assert "SortAggregate" not in text


def test_loose_match_is_the_only_python_step(spark, data_root):
    text = plan(catalog.playlist_artist_loose_match(spark, os.path.join(data_root, "sf0.001")))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


PARSING = [
    extract.artist_hits,
    extract.track_hits,
    extract.show_summary,
    extract.response_items,
    extract.response_states,
    checks.next_page_requests,
    checks.request_outcomes,
]


@pytest.mark.parametrize("query", PARSING, ids=[q.__name__ for q in PARSING])
def test_each_body_is_parsed_once(spark, data_root, query):
    assert plan(query(spark, os.path.join(data_root, "sf0.001"))).count("from_json(") == 1


def unreduced_joins(node) -> list[str]:
    """Joins of an optimized plan with a side whose rows were not reduced by an aggregate."""
    children = [node.children().apply(k) for k in range(node.children().size())]
    found = [bad for child in children for bad in unreduced_joins(child)]
    if node.nodeName() == "Join" and not all("Aggregate" in child.toString() for child in children):
        found.append(node.toString())
    return found


def test_a_hot_artist_is_reduced_before_every_join(spark):
    stage = spark.createDataFrame([(1, 1, "N", "a", 5, "jazz")], "export_batch int, row_no int, artist_name string, artist_id string, popularity int, genres string")
    members = spark.createDataFrame([("b", "B")], DIM_ARTIST)
    genres = spark.createDataFrame([(1, "jazz")], DIM_GENRE)
    facts = spark.createDataFrame([("b", 1, 1)], "artist_id string, popularity int, genre_id bigint")
    for result in (
        star.new_artist_members(stage, members),
        star.new_artist_facts(stage, genres, facts),
        star.registry_delta(stage, members),
        star.incoming_members(stage),
        star.first_batch_rows(stage),
        star.changed_artists(stage, members, facts),
        quality.check_foreign_keys(facts, {"artist_id": members}),
    ):
        assert not unreduced_joins(result._jdf.queryExecution().optimizedPlan())
