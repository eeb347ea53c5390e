"""Check that salting and prefiltering change how a join executes without changing its result."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from simtally.operators.enrichment import left_join_counts_on_id
from simtally.operators.joins import (
    SaltingPlan,
    prefilter_by_ids,
    plan_salting,
    split_by_keys,
)
from tests.support import LARGE_SCALE_CONF, bag, session_conf

JOIN_KEYS = ["market", "sim_no"]


def table(spark, value_col, rows_per_key):
    rows = [(*key, i) for key, count in rows_per_key.items() for i in range(count)]
    return spark.createDataFrame(rows, f"market string, sim_no string, {value_col} int")


def max_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    row_counts = {
        ("EU", "left"): (90, 1),
        ("EU", "right"): (2, 25),
        ("USA", "right"): (3, 0),
        ("EU", "both"): (30, 40),
        ("EU", "unmatched"): (70, 0),
        ("EU", "unasked"): (0, 70),
        ("EU", ""): (4, 30),
        ("EU", None): (50, 50),
        ("EU", "ordinary"): (2, 2),
    }
    left_df = table(spark, "a", {key: counts[0] for key, counts in row_counts.items()})
    right_df = table(spark, "b", {key: counts[1] for key, counts in row_counts.items()})
    with session_conf(
        spark, LARGE_SCALE_CONF | {"spark.simtally.join.rowsPerTask": "4"}
    ):
        plan = plan_salting(JOIN_KEYS, left_df, right_df)
        assert (len(plan.grids), plan.left_rows) == (7, left_df.count())
        assert bag(plan.join(left_df, right_df, how)) == bag(
            left_df.join(right_df, JOIN_KEYS, how)
        )


@pytest.mark.parametrize("heavy_side", ["left", "right"])
def test_salting_distributes_identical_hot_key_rows_evenly(spark, heavy_side):
    range_df = spark.range(0, 300_000, numPartitions=60)
    unique_df = range_df.select(col("id").cast("string").alias("sim_no"))
    skewed_df = unique_df.withColumn(
        "sim_no", expr("if(pmod(hash(sim_no), 3) = 0, '1', sim_no)")
    )
    left_df, right_df = (
        (skewed_df, unique_df) if heavy_side == "left" else (unique_df, skewed_df)
    )
    conf = LARGE_SCALE_CONF | {
        "spark.simtally.join.sampleFraction": "0.1",
        "spark.simtally.join.rowsPerTask": "1000",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_conf(spark, conf):
        plan = plan_salting(["sim_no"], left_df, right_df)
        assert max_partition_fraction(left_df.join(right_df, "sim_no", "left")) > 0.25
        assert max_partition_fraction(plan.join(left_df, right_df, "left")) < 0.12


def test_salt_assignment_is_deterministic_regardless_of_row_order(spark):
    df = table(spark, "a", {("EU", "1"): 200})
    plan = SaltingPlan(JOIN_KEYS, {"EU 1 ": (8, 1)})
    salted_rows = bag(plan.left(df))
    assert bag(plan.left(df.sortWithinPartitions(desc("a")))) == salted_rows
    assert len({row[-1] for row in salted_rows}) == 8


def test_partition_assignment_is_stable_after_shuffle_output_loss(spark):
    left_df = table(spark, "a", {("EU", "1"): 200, ("EU", "2"): 3}).distinct()
    right_df = table(spark, "b", {("EU", "1"): 30, ("EU", "2"): 1})
    with session_conf(spark, LARGE_SCALE_CONF):
        joined_df = plan_salting(JOIN_KEYS, left_df, right_df).join(
            left_df, right_df, "left"
        )
        assignments_df = joined_df.withColumn("task", spark_partition_id())
        expected = bag(assignments_df)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert bag(assignments_df) == expected


def test_salted_join_rejects_unsupported_join_type(spark):
    df = table(spark, "a", {})
    with pytest.raises(ValueError, match="not full"):
        SaltingPlan(JOIN_KEYS).join(df, df, "full")


def test_prefilter_applies_only_within_broadcast_limit(spark):
    master_df = table(spark, "a", {("EU", "1"): 2, ("EU", "2"): 1})
    ids_df = table(spark, "b", {("EU", "1"): 3})
    with session_conf(spark, {"spark.simtally.join.broadcastIds": "3"}):
        assert bag(prefilter_by_ids(master_df, ids_df)) == bag(
            master_df.filter("sim_no = '1'")
        )
    with session_conf(spark, {"spark.simtally.join.broadcastIds": "2"}):
        assert prefilter_by_ids(master_df, ids_df) is master_df


def test_split_by_keys_has_few_false_positives_above_broadcast_limit(spark):
    master_df = spark.range(50_000).selectExpr(
        "nullif(string(id DIV 2), '0') AS sim_no", "id"
    )
    matching_df = master_df.filter("id DIV 2 % 25 = 0")
    with session_conf(spark, {"spark.simtally.join.broadcastIds": "250"}):
        candidates, unmatched = map(
            bag, split_by_keys(master_df, matching_df, "sim_no")
        )
    assert candidates + unmatched == bag(master_df)
    assert bag(matching_df) <= candidates
    assert candidates.total() < 2000 + 0.01 * 48_000


def test_detects_hot_key_in_highly_compressed_input(spark, tmp_path):
    spark.range(1_000_000).select(lit("1").alias("sim_no")).write.parquet(
        str(tmp_path / "ids")
    )
    assert plan_salting(["sim_no"], spark.read.parquet(str(tmp_path / "ids"))).grids


@pytest.mark.parametrize(
    "selective, broadcast_ids", [(False, 0), (True, 0), (True, 10**6)]
)
def test_duplicate_master_rows_scale_counts_without_join_fanout(
    spark, selective, broadcast_ids
):
    history_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, '0', string(id)) AS sim_no",
        "id % 800 AS day",
        "1 AS activations",
    )

    def get_join_totals(copies):
        master_df = spark.range(1 - copies, 30_000).selectExpr(
            "string(greatest(id, 0)) AS sim_no"
        )
        joined_df = left_join_counts_on_id(
            history_df, master_df, ["activations"], selective
        )
        return joined_df.agg(F.count("*"), F.sum("activations")).first()

    with session_conf(spark, {"spark.simtally.join.broadcastIds": str(broadcast_ids)}):
        assert get_join_totals(1) == (20_800, 30_000)
        assert get_join_totals(20_000) == (20_800, 20_000 + 10_000 * 20_000)
