"""Loading random export batches at once equals applying them one by one in plain Python,
insert-only and with replacement. Names, ids and genres are made up for the test."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from setlist.operators import star
from setlist.plans import artist_star
from setlist.sources.store import ParquetStore
from tests.fixtures import exports

ROW = st.tuples(
    st.integers(1, 4),
    st.sampled_from(["Ana", "Bo", "Cy", "Ana II", ""]),
    st.sampled_from(["a1", "a2", "a3", "a4"]),
    st.sampled_from(["7", " 42", "100", "n/a", "42.0", None]),
    st.sampled_from(["jazz", "folk", "jazz, folk", "folk, jazz", None]),
)
STORED_GENRES = [(1, "folk"), (4, "blues"), (5, "folk")]
STORED_MEMBERS = [("a1", "Old Ana")]
STORED_FACTS = [("a1", 3, 1), ("a9", 1, 4)]


def popularity(text):
    match = re.fullmatch(r"\s*([0-9]{1,3})\s*", text or "")
    return int(match.group(1)) if match else None


def simulate(rows, replace):
    stage = [(b, n, i, popularity(p), g) for b, n, i, p, g in rows if n and i and g and popularity(p) is not None]
    genres = list(STORED_GENRES)
    members = list(STORED_MEMBERS)
    facts = [f + (None,) for f in STORED_FACTS]
    for batch in sorted({r[0] for r in stage}):
        part = [r for r in stage if r[0] == batch]
        top = max(k for k, _ in genres)
        for k, g in enumerate(sorted({r[4] for r in part} - {g for _, g in genres})):
            genres.append((top + k + 1, g))
        key = {}
        for k, g in genres:
            key[g] = min(key.get(g, k), k)
        ids = {r[2] for r in part}
        name = {i: max(r[1] for r in part if r[2] == i) for i in ids}
        new = {(r[2], r[3], key[r[4]], batch) for r in part}
        if replace:
            members = [m for m in members if m[0] not in ids] + [(i, name[i]) for i in ids]
            facts = [f for f in facts if f[0] not in ids] + sorted(new)
        else:
            members += [(i, name[i]) for i in ids if i not in {m[0] for m in members}]
            facts += sorted(f for f in new if f[0] not in {g[0] for g in facts})
    return sorted(genres), sorted(members), sorted(facts, key=str)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(ROW, min_size=1, max_size=12), st.booleans())
def test_batches_at_once_equal_python_one_by_one(spark, scratch, rows, replace):
    numbered = [(b, n + 1, name, aid, pop, genres) for n, (b, name, aid, pop, genres) in enumerate(rows)]
    store = ParquetStore(spark, f"{scratch}/{abs(hash((tuple(rows), replace)))}")
    stamp = F.localtimestamp().alias("loaded_at")
    artist_star.seed_store(
        store,
        spark.createDataFrame(STORED_GENRES, "genre_id bigint, genres string").select("*", stamp),
        spark.createDataFrame(STORED_MEMBERS, "artist_id string, artist_name string").select("*", stamp),
        spark.createDataFrame(STORED_FACTS, "artist_id string, popularity int, genre_id bigint").select("*", stamp),
    )
    artist_star.load_export_batches(
        store, star.stage_exports(exports(spark, numbered)), on_change="replace" if replace else "ignore"
    )
    genres, members, facts = simulate(rows, replace)
    assert sorted(map(tuple, store.read("dim_genre").select("genre_id", "genres").collect())) == genres
    assert sorted(map(tuple, store.read("dim_artist").select("artist_id", "artist_name").collect())) == members
    got = store.read("fact").select("artist_id", "popularity", "genre_id", "export_batch").collect()
    assert sorted(map(tuple, got), key=str) == facts
