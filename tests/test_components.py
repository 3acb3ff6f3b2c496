"""Connected components against a plain search."""

from setlist.operators.components import connected


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(40, 7), (3, 3), (200, 90), (90, 150)]
    got = {r["node"]: r["component"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {k: 90 for k in [*range(100, 161), 200, 90]} | {k: 7 for k in range(7, 41)}
    assert got == want


def test_no_links_give_no_components(spark):
    assert connected(spark.createDataFrame([], "a string, b string")).count() == 0
