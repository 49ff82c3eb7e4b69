"""Ranking, salting and grouping preserve every row regardless of partitioning."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hubward.operators.grouped import (
    CachedChunks,
    Kernel,
    apply_to_chunks,
    apply_to_groups,
    deduplicate_within_chunks,
)
from hubward.operators.ranking import (
    OrderStatistics,
    add_row_numbers,
    get_row_at_rank,
    top_rows,
)
from hubward.operators.sizing import (
    collect_if_small,
    local_table,
    estimate_partitions,
    materialize_small,
)
from hubward.operators.skew import lookup_join, salt_hot_keys
from hubward.settings import session_settings
from tests.support import assert_rows_equal, physical_plan


@pytest.fixture
def skewed(spark):
    """Return ids 0 to 599 with a skewed key: over half of the rows have key 0."""
    return spark.range(600, numPartitions=3).selectExpr(
        "if(id % 2 = 0, 0, id % 7) AS key", "id"
    )


def row_numbers_by_id_desc(rows):
    counts = Counter()
    for key, row_id in sorted(rows, reverse=True):
        counts[key] += 1
        yield key, row_id, counts[key]


def test_rows_are_numbered_across_partitions(spark, skewed):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_numbers(skewed, [F.desc("id")], ["key"])
        assert_rows_equal(numbered_df, row_numbers_by_id_desc(skewed.collect()))
        assert add_row_numbers(skewed, ["id"]).filter("place <> id + 1").isEmpty()
    assert add_row_numbers(skewed.limit(0), ["id"], ["key"]).isEmpty()


@pytest.mark.parametrize("top_limit", [1000, 2])
def test_top_rows(skewed, limits, top_limit):
    limits(TOP_ROWS=top_limit)
    expected = [row for row in row_numbers_by_id_desc(skewed.collect()) if row[2] <= 50]
    assert_rows_equal(top_rows(skewed, [F.desc("id")], 50, ["key"]), expected)
    assert get_row_at_rank(skewed, ["id"], 600).id == 599
    assert get_row_at_rank(skewed, ["id"], 601) is None


def test_small_top_n_applies_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = physical_plan(top_rows(skewed, ["id"], 5, ["key"])).split(
        "Exchange"
    )[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_order_statistics_are_exact(spark):
    rng = random.Random(0)
    values = [0.0] * 50 + [1.5] * 400 + [1 + i * 2.0**-52 for i in range(30)]
    values += [float("inf"), 1e-300] + [rng.lognormvariate(0, 3) for _ in range(700)]
    statistics = OrderStatistics(local_table(spark, zip(values), "x DOUBLE"), "x")
    ranks = [1, 2, 300, 500, *range(735, 775, 5), len(values) - 50, len(values)]
    descending = sorted(values, reverse=True)
    assert statistics.count == len(values)
    assert statistics.largest([*ranks, len(values) + 1]) == [
        descending[r - 1] for r in ranks
    ] + [0.0]


def test_salted_join_matches_plain_join_with_bounded_buckets(skewed):
    right_df = skewed.filter("id < 200").withColumnRenamed("id", "other")
    salted = salt_hot_keys(skewed, right_df, ["key"], max_rows=50)
    joined_df = salted.left.join(salted.right, salted.keys).select("id", "other")
    assert salted.left_is_split and salted.right_is_split
    assert_rows_equal(
        joined_df, skewed.join(right_df, "key").select("id", "other").collect()
    )
    for side_df in (salted.left, salted.right):
        assert (
            side_df.groupBy(*salted.keys).count().agg(F.max("count")).first()[0] <= 75
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, limits, how):
    limits(HOT_KEY_ROWS=45, COLLECT_VALUES=1)
    lookup_df = local_table(
        spark, [(0, "hot"), (3, "cold"), (99, "unused")], "key LONG, name STRING"
    )
    expected = skewed.join(lookup_df, "key", how).collect()
    assert_rows_equal(lookup_join(skewed, lookup_df, ["key"], how, 3), expected)


def test_groups_are_preserved_across_arrow_batches(spark, skewed):
    keyed_df = skewed.withColumn(
        "name", F.when(F.col("key") != 3, F.col("key").cast("string"))
    )
    kernel = Kernel(
        lambda ids: (np.zeros(1, dtype=int), len(ids)),
        ["id"],
        ["name", "id"],
        "n LONG",
        True,
    )
    expected = keyed_df.groupBy("name").agg(F.min("id"), F.count("*")).collect()
    for batch_rows in (1, 43):
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
        ):
            assert_rows_equal(apply_to_groups(keyed_df, ["name"], kernel), expected)
            partial_df = apply_to_chunks(keyed_df, ["name"], kernel, max_rows=50)
            assert_rows_equal(
                partial_df.groupBy("name").agg(F.min("id"), F.sum("n")), expected
            )
            assert partial_df.filter("n > 50").isEmpty()


def test_cached_chunks_contain_each_row_exactly_once(skewed):
    kernel = Kernel(
        lambda ids: (np.arange(len(ids)), len(ids)), ["id"], ["key", "id"], "n LONG"
    )
    with CachedChunks(skewed, ["key"], max_rows=64) as chunks:
        assert_rows_equal(
            chunks.apply(kernel).filter("n <= 64").drop("n"), skewed.collect()
        )
        group_df = chunks.apply(kernel, F.col("key") == 3).drop("n")
        assert_rows_equal(group_df, skewed.filter("key = 3").collect())


def test_deduplicates_within_chunks_without_shuffle(skewed):
    deduplicated_df = deduplicate_within_chunks(
        skewed.selectExpr("nullif(key, 3) AS key"), max_rows=100
    )
    assert "Exchange" not in physical_plan(deduplicated_df)
    assert_rows_equal(
        deduplicated_df.groupBy("key").count(),
        [(key, 6) for key in (0, 1, 2, None, 4, 5, 6)],
    )


def test_partition_estimate_scales_with_table_size(spark):
    cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": 5000}):
        assert [
            estimate_partitions(spark.range(n_rows)) for n_rows in (10, 10**12)
        ] == [cores, 5000]


def test_size_checks(spark):
    assert collect_if_small(spark.range(11), 10) is None
    assert collect_if_small(spark.range(6001), 6000) is None
    assert [len(collect_if_small(spark.range(n), 6000)) for n in (0, 10, 6000)] == [
        0,
        10,
        6000,
    ]
    for size in (0, 3, 6000):
        df, count = materialize_small(spark.range(size))
        assert df.count() == count == size


def test_large_cached_chunks_use_one_arrow_batch_each(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    df = spark.range(0, 600_000, 1, 1)
    original_value = spark.conf.get(conf_key)

    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    with CachedChunks(df, [], max_rows=150_000) as chunks:
        assert_rows_equal(
            chunks._blocks.mapInArrow(get_batch_sizes, "n LONG"), [(1,)] * 4
        )
    assert spark.conf.get(conf_key) == original_value


def test_deduplicate_within_chunks_can_sort_each_chunk(spark):
    df = spark.range(20, 0, -1, 1).selectExpr(
        "nullif(id % 2, 0) AS a", "string(id % 3) AS b"
    )
    actual = [
        tuple(row) for row in deduplicate_within_chunks(df, 10, sort=True).collect()
    ]
    assert actual == [(a, b) for a in (1, None) for b in "012"] * 2
    assert deduplicate_within_chunks(df.limit(0), 10, sort=True).isEmpty()
