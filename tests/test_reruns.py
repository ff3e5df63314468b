"""Values and partitions that reruns, exports and audits must keep right."""

from __future__ import annotations

from pyspark.sql import functions as F

from dockyard.functions.csvfields import field_count
from dockyard.plans.audits import column_null_profile
from dockyard.plans.sales import txns_to_partitioned_table
from dockyard.sources.tables import read_table_files
from dockyard.store import new_database


def test_long_quoted_field_is_one_field(spark):
    line = 'a,"' + 'x,""y"",' * 12_000 + '",b'
    assert spark.createDataFrame([(line,)], "line string").select(field_count("line")).first()[0] == 3


def test_reload_moves_rows_between_states(spark, odd_dir):
    table = f"{new_database(spark, 'reload')}.txns"
    txns = read_table_files(spark, odd_dir, "txns").dropDuplicates(["txnid"]).persist()
    txns_to_partitioned_table(txns, table)
    state = txns.where("state is not null and state != ''").groupBy("state").count().orderBy("state").first()[0]
    moved = txns.withColumn("state", F.when(F.col("state") == state, "O'Moved / 100%").otherwise(F.col("state")))
    december = moved.where("dt >= '2021-12-01'")
    got = txns_to_partitioned_table(december, table)
    assert got.count() == txns.count()
    assert got.where(F.col("month") == "2021-12-01").where(F.col("state") == state).count() == 0
    assert got.where("dt < '2021-12-01'").exceptAll(txns.where("dt < '2021-12-01'").withColumn("month", F.trunc("dt", "month"))).count() == 0
    assert txns_to_partitioned_table(txns, table).count() == txns.count()


def test_blank_text_counts_all_white_space(spark):
    df = spark.createDataFrame([("\r",), ("\t \n",), ("",), (" a ",), (None,)], "line string")
    row = column_null_profile("t", df).first()
    assert (row["empty_count"], row["null_count"]) == (3, 1)
