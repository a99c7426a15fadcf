"""Tests for the salted aggregation and connected components used in deduplication."""

from random import Random

from pyspark.sql import functions as F

from nearwise.llm.components import connected_components
from nearwise.llm.salting import get_duplicate_rows
from nearwise.storage.scratch import Workspace
from tests.llm.corpus import brute_force_components
from tests.support import rows, override_spark_conf


def test_salted_aggregation_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 3) AS key"
    )
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_spark_conf(spark, conf):
        duplicates_df = get_duplicate_rows(
            skewed_df, ["key"], ["id"], size=F.count("*")
        )
        pdf = duplicates_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        len(pdf) == 9000
        and (pdf["size"] == pdf.groupby("key").id.transform("size")).all()
    )
    assert pdf.task.value_counts().max() < 9000 / 5


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = Random(1)
    chain = rng.sample(range(40), 40)
    edges = {*zip(chain, chain[1:]), *((99, leaf) for leaf in range(60, 90)), (50, 50)}
    edges |= {(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(45)}
    expected = brute_force_components(
        160, lambda src, dst: {(src, dst), (dst, src)} & edges
    )
    with Workspace(spark, "test") as workspace:
        actual = rows(
            connected_components(spark.createDataFrame([*edges] * 2), workspace)
        )
    assert actual == [
        (node, label) for node, label in enumerate(expected) if node != label
    ]
    assert not workspace.exists()
