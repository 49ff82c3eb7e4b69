"""Test that every streaming job recovers from a restart without data loss or duplicates.

The tests simulate the worst-case failure: a micro-batch's output is written, but Spark has not yet
recorded the commit in the checkpoint, so the batch is reprocessed on restart.
"""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hubward.operators.sizing import local_table
from hubward.streaming import clustering, monitoring, retail
from hubward.streaming.replay import replay_table
from hubward.streaming.runner import StreamJob
from tests import brute_force as brute
from tests.brute_force import Points
from tests.support import (
    assert_rows_equal,
    center_table,
    physical_plan,
    point_table,
    record_calls,
    collect_rows,
    generate_clustered_points,
)

BASE_DATE = datetime(2025, 3, 1)
CENTERS = Points.of([(1, [0.0, 0.0]), (2, [10.0, 0.0]), (3, [500.0, 0.0])])


def hours(count):
    return BASE_DATE + timedelta(hours=count)


@pytest.fixture
def run_with_a_stop(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = tmp_path / "out"

    def run(start_job, first_df, second_df):
        stream = None
        for batch_df in (first_df, second_df):
            for commit_file in output_dir.glob("_checkpoints/*/commits/*"):
                commit_file.unlink()
            batch_df.coalesce(1).write.parquet(input_dir, mode="append")
            stream = stream or spark.readStream.schema(first_df.schema).parquet(
                input_dir
            )
            job = start_job(StreamJob(spark, str(output_dir)), stream).wait()
        return job

    return run


@pytest.fixture
def sales(spark):
    schema = "product_id STRING, customer_id LONG, sold_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    first = [
        ("A", 1, BASE_DATE, BASE_DATE),
        ("A", 1, BASE_DATE, BASE_DATE),
        ("B", 1, None, BASE_DATE),
        (None, 1, BASE_DATE, BASE_DATE),
    ]
    second = [
        ("A", 1, BASE_DATE, hours(1)),
        ("B", 2, BASE_DATE, hours(72)),
        ("B", 3, BASE_DATE, hours(73)),
    ]
    literal_cols = {"quantity": F.lit(1), "country": F.lit("Italy")}
    return [
        local_table(spark, rows, schema).withColumns(literal_cols)
        for rows in (first, second)
    ]


@pytest.fixture
def readings(spark):
    schema = "id LONG, point ARRAY<DOUBLE>, measured_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    first = [
        (1, [1.0, 0.0], hours(5), hours(5)),
        (2, [10.0, 4.0], BASE_DATE, BASE_DATE),
    ]
    second = [
        (3, [0.0, 2.0], BASE_DATE, hours(9)),
        (4, [0.0, 9.0], BASE_DATE, hours(99)),
    ]
    return [local_table(spark, rows, schema) for rows in (first, second)]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_table_splits_input_into_micro_batches(spark, tmp_path, files):
    rows = [(month, datetime(2025, month, 1)) for month in range(1, 13)]
    source_df = local_table(spark, rows, "id LONG, received_at TIMESTAMP_NTZ")
    source_df.repartitionByRange(files, "id").write.parquet(
        str(tmp_path / "arrivals.parquet")
    )
    job = StreamJob(spark, str(tmp_path / "out"))
    batch_sizes = []
    stream = replay_table(spark, str(tmp_path), "arrivals", ["id"], deliveries=3)
    sink = job.table("seen", "id LONG")
    job.for_each_delivery(
        "seen", stream, lambda df, _: batch_sizes.append(df.count()), [sink]
    )
    job.wait()
    assert batch_sizes == [4, 4, 4]


def test_new_pairs_are_deduplicated_across_batches(run_with_a_stop, sales):
    job = run_with_a_stop(retail.emit_new_pairs, *sales)
    assert_rows_equal(job.read("pairs"), [("A", 1), ("B", 1), ("B", 2), ("B", 3)])


def test_popularity(spark, run_with_a_stop):
    # The truncated line is synthetic test data.
    batch_lines = [
        ["t,A,x,1,x,x,1,Italy", "t,A"],
        ["t,A,x,1,x,x,01,ITALY", "t,A,x,1,x,x,2,Italy"],
    ]
    schema = "file_name STRING, line STRING"
    batches = [
        local_table(spark, (("f", line) for line in lines), schema)
        for lines in batch_lines
    ]
    job = run_with_a_stop(
        lambda job, df: retail.track_popularity(job, df, "italy"), *batches
    )
    assert_rows_equal(job.read("popularity"), [("A", 2)])
    assert_rows_equal(job.read("quarantine"), [("f", "t,A", "short")])


def test_daily_popularity(run_with_a_stop, sales):
    job = run_with_a_stop(
        lambda job, df: retail.track_daily_popularity(job, df, 72), *sales
    )
    assert_rows_equal(
        job.read("daily_popularity"),
        [(BASE_DATE.date(), "A", 1), (BASE_DATE.date(), "B", 1)],
    )
    rejected_df = job.read("set_aside").select("customer_id", "reason")
    assert_rows_equal(rejected_df, [(1, "undated"), (3, "late")])


def test_outranked_product_is_removed_from_leaderboard(run_with_a_stop, sales):
    job = run_with_a_stop(lambda job, df: retail.track_top_products(job, df, 1), *sales)
    assert_rows_equal(job.read("board"), [("italy", 1, "B", 3)])


def test_only_top_k_updates_are_merged_into_leaderboard(
    spark, run_with_a_stop, monkeypatch
):
    first = [
        ("B", 1, "Italy"),
        ("B", 1, "ITALY"),
        ("", 1, ""),
        ("C", 1, None),
        (None, 1, "Italy"),
    ]
    second = [
        ("B", 2, "Italy"),
        ("B", None, "Italy"),
        ("A", 1, "Italy"),
        ("A", 2, "italy"),
    ]
    schema = "product_id STRING, customer_id LONG, country STRING"
    batches = [
        local_table(spark, rows * 2, schema).withColumn("quantity", F.lit(1))
        for rows in (first, second)
    ]
    top_products_calls = record_calls(monkeypatch, retail, "top_products")
    job = run_with_a_stop(
        lambda job, df: retail.track_top_products(job, df, 1), *batches
    )
    assert_rows_equal(job.read("board"), [("italy", 1, "A", 2), ("", 1, "", 1)])
    candidates_df, *_ = top_products_calls[-1]
    assert "WindowGroupLimit" in physical_plan(candidates_df)


def test_outlier_alerts(spark, run_with_a_stop, readings):
    centers_df = center_table(spark, CENTERS)
    first_df = readings[0].withColumn("point", F.expr("if(id = 1, array(1D), point)"))
    job = run_with_a_stop(
        lambda job, df: monitoring.emit_outlier_alerts(job, df, 2, centers_df, 2),
        first_df,
        readings[1],
    )
    assert_rows_equal(job.read("alerts"), [(2, 2, 4.0), (4, 1, 9.0)])
    assert_rows_equal(job.read("quarantine").select("id", "reason"), [(1, "wrong_dim")])


def test_center_load(spark, run_with_a_stop, readings):
    centers_df = center_table(spark, CENTERS)
    job = run_with_a_stop(
        lambda job, df: monitoring.track_center_load(job, df, centers_df, 1, 72),
        *readings,
    )
    assert_rows_equal(
        job.read("daily_load"),
        [(BASE_DATE.date(), 1, 2, 1, 2.0), (BASE_DATE.date(), 2, 1, 1, 4.0)],
    )
    assert_rows_equal(job.read("set_aside").select("id", "reason"), [(4, "late")])


def test_ball_weights(spark, run_with_a_stop, readings):
    centers_df = center_table(spark, CENTERS)
    job = run_with_a_stop(
        lambda job, df: monitoring.track_ball_weights(
            job, df, centers_df, 4, "measured_at"
        ),
        *readings,
    )
    assert_rows_equal(
        job.read("ball_weights"),
        [(1, 2, 2, hours(5)), (2, 1, 1, BASE_DATE), (3, 0, 0, None)],
    )


def test_objectives(spark, run_with_a_stop, readings):
    centers_df = center_table(spark, CENTERS, plan=[1, 1, 2])
    job = run_with_a_stop(
        lambda job, df: monitoring.track_objectives(job, df, centers_df, ["plan"], 2),
        *readings,
    )
    assert_rows_equal(job.read("objectives"), [(1, 4, 2.0), (2, 4, 499.0)])
    assert job.read("longest_distances").count() == 6


def test_summary_is_bounded_and_preserves_total_weight(spark, run_with_a_stop):
    points = generate_clustered_points(1, 600)
    batches = point_table(spark, points[:300]), point_table(spark, points[300:])
    job = run_with_a_stop(
        lambda job, df: clustering.track_summary(job, df, 40), *batches
    )
    summary = Points.of(collect_rows(job.read("summary")))
    assert len(summary) <= 40 and summary.weights.sum() == 600


def test_centers_objective_is_within_twice_baseline(spark, run_with_a_stop):
    points = generate_clustered_points(2, 600).unweighted()
    sorted_by_x = points[points.xs[:, 0].argsort()]
    batches = point_table(spark, sorted_by_x[:300]), point_table(
        spark, sorted_by_x[300:]
    )
    job = run_with_a_stop(
        lambda job, df: clustering.track_centers(job, df, 4, 10), *batches
    )
    centers = Points.of(collect_rows(job.read("centers")))
    baseline_objective = brute.objective(
        points.xs, brute.solve(points, 4, 10)[0].xs, 10
    )
    assert job.read("summary").agg(F.sum("weight")).first()[0] == 600
    assert brute.objective(points.xs, centers.xs, 10) <= 2 * baseline_objective


def test_recent_centers_exclude_days_outside_window(spark, run_with_a_stop):
    schema = "id LONG, point ARRAY<DOUBLE>, measured_at TIMESTAMP_NTZ"
    first = [(1, [1.0], hours(23)), (2, [2.0], hours(24)), (3, [3.0], None)]
    second = [(4, [4.0], hours(3 * 24)), (5, [5.0], BASE_DATE)]
    job = run_with_a_stop(
        lambda job, df: clustering.track_recent_centers(job, df, 5, 0, days=3),
        local_table(spark, first, schema),
        local_table(spark, second, schema),
    )
    assert_rows_equal(job.read("centers"), [(2, [2.0]), (4, [4.0])])
    assert_rows_equal(
        job.read("daily_summaries").select("id", "weight"), [(2, 1), (4, 1)]
    )
