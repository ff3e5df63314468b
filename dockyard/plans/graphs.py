"""Entity resolution and ring detection with connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.text import identity_name
from dockyard.operators.components import connected_components
from dockyard.sources.tables import read_table_files


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Link customer ids sharing a normalised name and an age (and rows
    sharing an id), transitively.  Each (name, age) group links its ids to
    the group's smallest id (a star, not all pairs).  One row per id with
    the cluster's smallest id and its number of ids."""
    keyed = customers.select("id", identity_name("name").alias("_n"), "age").where(F.col("id").isNotNull())
    groups = keyed.where(F.col("_n").isNotNull() & F.col("age").isNotNull())
    hub = groups.groupBy("_n", "age").agg(F.min("id").alias("_hub"))
    edges = groups.join(hub, ["_n", "age"]).select(F.col("id").alias("src"), F.col("_hub").alias("dst"))
    labels = connected_components(edges, keyed.select(F.col("id").alias("node")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("cluster_id"), "cluster_size")


def card_terminal_components(dedup: DataFrame) -> DataFrame:
    """Components of the card-terminal usage graph.  Cards and terminals
    become ``c:``/``t:`` nodes, so a component's smallest node is its
    smallest card token.  One row per card with that token and the
    component's distinct cards and terminals."""
    use = dedup.select("card", "terminal").where(F.col("card").isNotNull() & F.col("terminal").isNotNull()).distinct()
    edges = use.select(F.concat(F.lit("c:"), "card").alias("src"), F.concat(F.lit("t:"), "terminal").alias("dst"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(
        F.count(F.when(F.col("node").startswith("c:"), 1)).alias("cards"),
        F.count(F.when(F.col("node").startswith("t:"), 1)).alias("terminals"))
    cards = labels.where(F.col("node").startswith("c:")).join(sizes, "component")
    return cards.select(F.expr("substring(node, 3)").alias("card"), F.expr("substring(component, 3)").alias("component"),
                        "cards", "terminals")


def customer_identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_identity_clusters(read_table_files(spark, data_dir, "cust_data"))


def card_terminal_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from dockyard.plans.live import topic_dedup
    return card_terminal_components(topic_dedup(spark, data_dir))
