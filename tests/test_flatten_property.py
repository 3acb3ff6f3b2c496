"""Flattening random response bodies agrees with a plain Python reading of the JSON.

Bodies are generated with any field missing or null, null items, empty lists, text with
quotes, accents and padding, repeated landings and truncated bodies (all made up)."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from setlist.operators import flatten
from tests.fixtures import responses

TEXT = st.one_of(st.none(), st.text(alphabet="aZé ñ'\",&\\は", max_size=6))
INT = st.one_of(st.none(), st.integers(0, 200))


def maybe(d):
    """Drop some keys entirely, so missing and null both occur."""
    return st.fixed_dictionaries({}, optional=d)


CREDIT = st.one_of(st.none(), maybe({"name": TEXT, "id": TEXT}))
ITEMS = {
    "artist": maybe({"name": TEXT, "id": TEXT, "href": TEXT, "popularity": INT,
                     "genres": st.one_of(st.none(), st.lists(st.text(alphabet="ab c", max_size=3), max_size=3))}),
    "album": maybe({"name": TEXT, "artists": st.one_of(st.none(), st.lists(CREDIT, max_size=3)),
                    "release_date": TEXT, "external_urls": maybe({"web": TEXT})}),
    "playlist": maybe({"name": TEXT, "owner": st.one_of(st.none(), maybe({"display_name": TEXT})),
                       "tracks": st.one_of(st.none(), maybe({"total": INT})), "external_urls": maybe({"web": TEXT})}),
    "track": maybe({"name": TEXT, "artists": st.one_of(st.none(), st.lists(CREDIT, max_size=3)),
                    "album": st.one_of(st.none(), maybe({"name": TEXT, "release_date": TEXT, "total_tracks": INT})),
                    "available_markets": st.one_of(st.none(), st.lists(st.sampled_from(["DE", "FR", "JP"]), max_size=3)),
                    "duration_ms": INT, "popularity": INT, "preview_url": TEXT,
                    "external_urls": maybe({"web": TEXT})}),
}


def body_strategy(kind):
    items = st.one_of(st.none(), st.lists(st.one_of(st.none(), ITEMS[kind]), max_size=4))
    return st.builds(lambda its: json.dumps({kind + "s": {"items": its, "total": 3}}), items)


RESPONSES = st.lists(
    st.tuples(st.sampled_from(sorted(ITEMS)), st.booleans(), st.booleans()).flatmap(
        lambda t: st.tuples(st.just(t[0]), body_strategy(t[0]), st.just(t[1]), st.just(t[2]))
    ),
    min_size=1,
    max_size=6,
)


def s(v):
    return "" if v is None else v


def expected(rows):
    out = {k: set() for k in ITEMS}
    for rid, kind, body in rows:
        try:
            page = json.loads(body)[kind + "s"]
        except (ValueError, KeyError, TypeError):
            continue
        for pos, it in enumerate(page.get("items") or []):
            if it is None:
                continue
            if kind == "artist":
                out[kind].add((rid, pos, s(it.get("name")), s(it.get("id")), s(it.get("href")), it.get("popularity"),
                               ", ".join(it.get("genres") or [])))
            elif kind == "album":
                first = (it.get("artists") or [None])[0] or {}
                out[kind].add((rid, pos, s(it.get("name")), s(first.get("name")), s(it.get("release_date")),
                               s((it.get("external_urls") or {}).get("web"))))
            elif kind == "playlist":
                out[kind].add((rid, pos, s(it.get("name")), s((it.get("owner") or {}).get("display_name")),
                               (it.get("tracks") or {}).get("total") or 0, s((it.get("external_urls") or {}).get("web"))))
            else:
                album = it.get("album") or {}
                out[kind].add((rid, pos, s(it.get("name")),
                               tuple(s((c or {}).get("name")) for c in (it.get("artists") or [])),
                               s(album.get("name")), ", ".join(it.get("available_markets") or []),
                               s(album.get("release_date")), album.get("total_tracks") or 0,
                               it.get("duration_ms") or 0, it.get("popularity") or 0, s(it.get("preview_url")),
                               s((it.get("external_urls") or {}).get("web"))))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(RESPONSES)
def test_flatteners_agree_with_python(spark, generated):
    rows = []
    for i, (kind, body, repeated, truncated) in enumerate(generated):
        text = body[: len(body) // 2] if truncated else body
        rows.append((i, kind, text))
        if repeated:
            rows.append((i, kind, text))
    df = responses(spark, [(rid, kind, 200, body) for rid, kind, body in rows]).cache()
    want = expected(rows)
    got = {
        "artist": flatten.artist_hits(df),
        "album": flatten.album_hits(df),
        "playlist": flatten.playlist_hits(df),
        "track": flatten.track_hits(df),
    }
    for kind, frame in got.items():
        found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in frame.collect()]
        assert len(found) == len(set(found))
        assert set(found) == want[kind], kind
