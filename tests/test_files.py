import gzip

import pytest
from pyspark.sql import types as T
from setlist.plans.lists import parse_credit_cells

TRICKY = [
    ("plain", "a,b"),
    ('quoted "x"', 'say "hi", again'),
    ("  padded  ", "trailing "),
    ("line\nbreak", "crlf\r\nbreak"),
    ("Écho はやか रारेमो", "O'Hare & co"),
    ("", None),
]


def test_credit_cells_rejects_unparsable(spark, scratch):
    # cell 3 is a broken list, made up for the test
    cells = spark.createDataFrame([(1, '["A"]'), (2, "['B', 'C']"), (3, "['broken"), (4, None)], "k int, cell string")
    got = {r["k"]: r["artist_names"] for r in parse_credit_cells(cells, "cell", f"{scratch}/rejects").collect()}
    assert got == {1: ["A"], 2: ["B", "C"], 3: None, 4: None}
    assert [r["k"] for r in spark.read.parquet(f"{scratch}/rejects").collect()] == [3]
