"""Building blocks: cleaning, naming, joins, stamps, CSV and JDBC behaviour."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from dockyard.functions.dates import parse_day
from dockyard.operators.cleaning import deduplicate, drop_incomplete
from dockyard.operators.columns import derive, for_load_date, name_columns
from dockyard.operators.limits import preview


def test_drop_incomplete_drops_null_and_nan_only(spark):
    df = spark.createDataFrame([(1, None, 1.0), (2, "a", float("nan")), (3, "", 1.0), (4, " ", 1.0),
                                (5, "NaN", 1.0)], "k int, s string, x double")
    assert sorted(r.k for r in drop_incomplete(df).collect()) == [3, 4, 5]


def test_deduplicate_whole_rows(spark):
    df = spark.createDataFrame([(float("nan"), None), (float("nan"), None), (0.0, "a"), (-0.0, "a"), (0.0, "A")],
                               "x double, s string")
    assert deduplicate(df).count() == 3


def test_name_columns_arity(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert name_columns(df, ["x", "y", "z"]).columns == ["x", "y", "z"]
    with pytest.raises(Exception):
        name_columns(df, ["x", "y"])


def test_derive_and_select(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = derive(df, {"c": F.col("a") + F.col("b")}, select=["c", (F.col("c") * 2).alias("d")])
    assert out.first().asDict() == {"c": 3, "d": 6}


def test_load_date_forms():
    assert parse_day("26-Dec-21") == parse_day("26-DEC-21") == parse_day("2021-12-26") == dt.date(2021, 12, 26)
    with pytest.raises(ValueError):
        parse_day("12/26/2021")


def test_for_load_date_on_text_and_date_columns(spark):
    df = spark.createDataFrame([(1, dt.date(2021, 12, 26), "26-Dec-21")], "k int, d date, s string")
    assert for_load_date(df, "26-dec-21", "d").count() == 1
    assert for_load_date(df, "26-Dec-21", "s").count() == 1
    assert for_load_date(df, "26-DEC-21", "s").count() == 0


def test_preview_is_repeatable(spark):
    df = spark.createDataFrame([(3, 1.0), (1, float("nan")), (1, 2.0), (None, 0.0)], "k int, x double")
    rows = preview(df, 3, ["k", "x"], rank_column="rank").collect()
    assert [(r["rank"], r["k"], r["x"]) for r in rows][:2] == [(1, None, 0.0), (2, 1, 2.0)]


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00\r"), max_size=12)
