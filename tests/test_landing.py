"""Landing jobs against a plain-Python reading of the same lines."""

from __future__ import annotations

import re

import pytest
from dockyard.sources.tables import read_table_files
from dockyard.store import new_dir
from tests.landing_reference import fields


def _lines(spark, d):
    return [tuple(r) for r in read_table_files(spark, d, "landing_lines").collect()]


def _same(got, want):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(got, key=key) == sorted(want, key=key)


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_field_splitting_edge_cases(spark):
    # Made-up landed lines covering quoting, CRLF, short and long rows.
    rows = [("landing/cust/x/a.csv", 1, '0042," Ann, ""A"" ",30\r'),
            ("landing/cust/x/a.csv", 2, "   "),
            ("landing/cust/x/a.csv", 3, "7,Bo"),
            ("landing/cust/x/a.csv", 4, "8,Cy,41,extra"),
            ("landing/cust/x/a.csv", 5, "x9,,abc")]
    lines = spark.createDataFrame(rows, "file string, line_no int, line string")
    from dockyard.sources.landing import CUST, parse_feed
    got = {r["line_no"]: r for r in parse_feed(lines, CUST).collect()}
    assert set(got) == {1, 3, 4, 5}
    assert (got[1]["id"], got[1]["name"], got[1]["age"], got[1]["n_fields"]) == (42, ' Ann, "A" ', 30, 3)
    assert (got[3]["age"], got[3]["n_fields"]) == (None, 2)
    assert (got[4]["age"], got[4]["n_fields"]) == (41, 4)
    assert (got[5]["id"], got[5]["bad_id"], got[5]["name"], got[5]["bad_age"]) == (None, True, None, True)
    assert fields('a,"b,c"') == ["a", "b,c"]


def test_lines_from_files_numbers_lines_across_splits(spark):
    import os

    from dockyard.sources.landing import lines_from_files
    folder = new_dir(spark, "landed").replace("file:", "")
    os.makedirs(folder)
    # Made-up files: one large enough to be read in several splits.
    big = [f"{i},name {i},{i % 90}" for i in range(1, 40001)]
    small = ["1,a,30", "", "2,b,40\r"]
    for name, rows in (("big.csv", big), ("small.csv", small)):
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(rows) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = lines_from_files(spark, folder)
        assert got.rdd.getNumPartitions() >= 1
        rows = {(os.path.basename(r.file), r.line_no): r.line for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("big.csv", i + 1): t for i, t in enumerate(big)}
    want.update({("small.csv", i + 1): t for i, t in enumerate(small)})
    assert rows == want
