"""Tests for batch job side outputs, reruns and failure recovery. All input data is synthetic."""

import pytest
from pyspark.sql import functions as F

from hubward.cli import main
from hubward.jobs import clustering, ingest
from hubward.jobs.clustering import (
    NoveltyModel,
    write_centers,
    load_or_build_coreset,
    write_cluster_assignments,
)
from hubward.jobs.country_tables import CountryPopularityTable
from hubward.jobs.incremental import IncrementalCoresetTable, IncrementalPopularityTable
from hubward.jobs.kcenter import PointInput, run_shard_sweep
from hubward.operators.popularity import filter_sales, popularity, refused_requests
from hubward.operators.sizing import local_table
from hubward.plans import files
from hubward.settings import session_settings
from hubward.sources.ledger import PairLedger
from hubward.sources.stored import StoredTable
from hubward.sources.transactions import read_transactions
from tests import brute_force as brute
from tests.support import (
    assert_rows_equal,
    with_read_counter,
    physical_plan,
    point_table,
    record_calls,
    collect_rows,
    generate_clustered_points,
)
from tests.test_clustering import COMPACT_POINTS, SPREAD_POINTS

SALES_CSV = """\
t1,A,x,2,x,x,1,Italy
t2,A,x,5,x,x,1,Italy
t3,A,x,1,x,x,2,ITALY
t4,B,x,3,x,x,1,Italy
t5,B,x,-3,x,x,3,Italy
t6,B,x,1,x,x,4,France
t7,C,x,0,x,x,2,Italy
t8,10,x,1,x,x,5,France
t9,9,x,1,x,x,5,France
"""


@pytest.fixture
def sales_file(tmp_path):
    (tmp_path / "sales.csv").write_text(SALES_CSV)
    return str(tmp_path / "sales.csv")


def write_point_file(directory, points, extra_lines=""):
    (directory / "points.txt").write_text(
        "".join(f"{x},{y}\n" for x, y in points.xs) + extra_lines
    )
    return str(directory / "points.txt")


def read_stored_table(spark, path):
    return StoredTable(spark, str(path)).read()


def fail_on_evaluation(df):
    """Return a DataFrame with the same schema that raises an error if any row is evaluated."""
    return df.filter(F.assert_true(F.spark_partition_id() < 0).isNull()).repartition(2)


def transactions(spark, *rows):
    schema = "product_id STRING, customer_id LONG, country STRING, batch_no INT"
    return local_table(spark, rows, schema).withColumn("quantity", F.lit(1))


@pytest.mark.parametrize(
    ("h", "country", "n_pairs", "products"),
    [
        (0, "italy", 3, {"A": 2, "B": 1}),
        (0, "aLL", 8, {"10": 1, "9": 1, "A": 2, "B": 3, "C": 1}),
        (2, "all", 8, {"B": 3, "A": 2}),
        (2, "Spain", 0, {}),
    ],
)
def test_popularity_command(spark, sales_file, capsys, h, country, n_pairs, products):
    main(["popularity", "3", str(h), country, sales_file])
    product_lines = [
        f"Product {product} Popularity {count}; " for product, count in products.items()
    ]
    expected = ["Rows: 9", f"Product-customer pairs: {n_pairs}", *product_lines]
    assert capsys.readouterr().out.splitlines() == expected
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_worldwide_popularity_without_returns(spark, sales_file):
    purchases_df = filter_sales(
        read_transactions(spark, sales_file), "all", all_keeps_returns=False
    )
    assert_rows_equal(
        popularity(purchases_df), [("10", 1), ("9", 1), ("A", 2), ("B", 2)]
    )


def parse_printed_summary(capsys):
    return dict(line.split(": ", 1) for line in capsys.readouterr().out.splitlines())


def test_direct_command(spark, tmp_path, capsys):
    main(["direct", write_point_file(tmp_path, COMPACT_POINTS), "3", "1"])
    summary = parse_printed_summary(capsys)
    assert [summary[name] for name in ("n points", "k", "z", "num guesses")] == [
        "15",
        "3",
        "1",
        "5",
    ]
    assert float(summary["objective"]) == pytest.approx(1.562050)
    assert float(summary["solving seconds"]) > 0


def test_two_round_command(spark, tmp_path, capsys):
    path = write_point_file(tmp_path, SPREAD_POINTS, "1,NaN\n")
    main(["two-round", path, "3", "2", "1", "--output", str(tmp_path / "out")])
    summary = parse_printed_summary(capsys)
    assert (summary["path"], summary["n points"], summary["shards"]) == (
        path,
        "16",
        "1",
    )
    assert float(summary["final guess"]) == pytest.approx(0.781025)
    assert {
        f"{phase} seconds" for phase in ("reading", "coreset", "solving", "scoring")
    } < {*summary}
    assert_rows_equal(
        read_stored_table(spark, tmp_path / "out/centers").select("center_id"),
        [(0,), (5,), (9,)],
    )
    quarantine_df = read_stored_table(spark, tmp_path / "out/quarantine")
    assert_rows_equal(quarantine_df, [("points.txt", 16, "1,NaN", "not_finite")])
    with pytest.raises(SystemExit):
        main(["two-round", path, "3", "2", "1", "--strict"])
    assert "not_finite" in capsys.readouterr().err


def test_check_command_reports_first_malformed_line_across_file_splits(
    spark, tmp_path, capsys
):
    (tmp_path / "sales.csv").write_text(
        SALES_CSV * 20 + "cut,short\n" + SALES_CSV * 5 + "\n"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        main(["check", "transactions", str(tmp_path)])
    report = capsys.readouterr().out.splitlines()[-1].split("\t")
    assert report == ["sales.csv", "227", "2", "0", "0", "180", "False"]


def test_load_command(spark, tmp_path, capsys):
    main(
        [
            "load",
            "points",
            write_point_file(tmp_path, SPREAD_POINTS, "x\n"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert capsys.readouterr().out.startswith("Rows: 16\n")
    assert read_stored_table(spark, tmp_path / "out/quarantine").count() == 1


def test_query_command(spark, tmp_path, capsys):
    transactions_df = transactions(
        spark, ("A", 1, "", 1), ("A", 1, "", 2), ("B", None, "", 2)
    )
    transactions_df.write.parquet(str(tmp_path / "retail_rows.parquet"))
    main(["query", "distinct_pairs", str(tmp_path), "--output", str(tmp_path / "out")])
    assert capsys.readouterr().out.splitlines() == [
        "Rows: 1",
        "product_id\tcustomer_id",
        "A\t1",
    ]
    assert_rows_equal(
        read_stored_table(spark, tmp_path / "out/distinct_pairs"), [("A", 1)]
    )


@pytest.mark.parametrize(
    "command",
    [
        "popularity 4 10 all",
        "popularity 4 -1 all path",
        "popularity 0 1 all path",
        "direct path 3",
        "direct path 0 1",
        "direct path 1 -1",
        "two-round path 3 2",
        "two-round path 3 2 0",
        "two-round path 3 2 4 5",
        "query no_such_query path",
    ],
)
def test_cli_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2


def test_sweep_skips_logged_runs(spark, tmp_path):
    source = PointInput(write_point_file(tmp_path, SPREAD_POINTS))
    output_path = str(tmp_path / "out")
    first_sweep = collect_rows(run_shard_sweep(spark, source, 3, 2, [1], output_path))
    second_sweep = collect_rows(
        run_shard_sweep(spark, source, 3, 2, [1, 2], output_path).orderBy("shards")
    )
    assert second_sweep[:1] == first_sweep and len(second_sweep) == 2
    assert read_stored_table(spark, f"{output_path}/run_log").count() == 2


def test_sweep_reruns_when_input_changes(spark, tmp_path):
    def get_point_counts(points, **read_options):
        source = PointInput(
            write_point_file(tmp_path, points, "1,2,3\n"), **read_options
        )
        return collect_rows(
            run_shard_sweep(spark, source, 3, 2, [1], f"{tmp_path}/out").select(
                "n_points"
            )
        )

    assert (
        get_point_counts(SPREAD_POINTS),
        get_point_counts(COMPACT_POINTS),
        get_point_counts(COMPACT_POINTS, dim=3),
    ) == ([(16,)], [(15,)], [(1,)])


def test_quarantined_table_rows_keep_file_name_and_line_number(
    spark, tmp_path, monkeypatch
):
    rows = [
        (1, "z.csv", "9,9"),
        (2, "z.csv", "1,1"),
        (3, "a.csv", "2,2"),
        (4, "a.csv", "oops"),
    ]
    lines_df = local_table(spark, rows, "line_id LONG, file_name STRING, line STRING")
    lines_df.write.parquet(str(tmp_path / "location_text.parquet"))
    monkeypatch.setattr(files, "scratch_folder", lambda *_: str(tmp_path / "out"))
    assert min(files.kcenter_direct_job(spark, str(tmp_path)).collect()).center == [
        9,
        9,
    ]
    assert_rows_equal(
        read_stored_table(spark, tmp_path / "out/quarantine"),
        [("a.csv", 1, "oops", "not_numeric")],
    )


def test_load_transactions_is_idempotent(spark, tmp_path, monkeypatch):
    checkpoint_calls = record_calls(monkeypatch, type(spark.range(0)), "checkpoint")
    (tmp_path / "sales.csv").write_text(SALES_CSV + "cut,short\n")
    for _ in range(2):
        transactions_df = ingest.load_transactions(
            spark, str(tmp_path / "sales.csv"), str(tmp_path / "out")
        )
        assert transactions_df.count() == 9 and not checkpoint_calls
        quarantine_df = read_stored_table(spark, tmp_path / "out/quarantine")
        assert_rows_equal(quarantine_df, [("sales.csv", "cut,short", "short")])


def test_every_input_row_is_sharded_or_quarantined(spark, tmp_path):
    rows = [(-1, [1.0]), (3, [1.0]), (4, [2.0]), (5, None)]
    points_df = local_table(spark, rows, "id LONG, point ARRAY<DOUBLE>")
    assert_rows_equal(
        ingest.write_point_shards(points_df, 1, 4, str(tmp_path)),
        [(0, 1, 4, 4), (3, 2, -1, 3)],
    )
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("shards/*/shard=*")
    } == {"shard=0", "shard=3"}
    assert_rows_equal(
        read_stored_table(spark, tmp_path / "quarantine"), [(5, None, "missing")]
    )


def test_refresh_overwrites_only_requested_country_partitions(spark, tmp_path):
    table = CountryPopularityTable(spark, str(tmp_path))
    table.publish(
        transactions(spark, ("A", 1, "", 1), ("A", 1, "É/x", 1), ("B", 1, "007", 1))
    )
    assert len(list(tmp_path.glob("countries/folder=*"))) == 3
    table.refresh(
        transactions(spark, ("C", 1, "é/X", 1), ("D", 1, "", 1)), ["É/X", "007"]
    )
    assert_rows_equal(table.read(), [("", "A", 1), ("é/x", "C", 1)])
    table.publish(transactions(spark, ("E", 1, "007", 1)))
    assert_rows_equal(table.read(), [("007", "E", 1)])


def test_rejected_requests_include_reason(spark):
    rows = [(1, 0, ""), (2, -1, "x"), (3, None, "x"), (4, 5, None)]
    requests_df = local_table(spark, rows, "request_id INT, top_h INT, country STRING")
    rejected_df = refused_requests(requests_df)
    expected = [(2, "negative_top_h"), (3, "no_top_h"), (4, "no_country")]
    assert_rows_equal(rejected_df.select("request_id", "reason"), expected)


def test_popularity_merge_recovers_from_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    transactions_df = transactions(
        spark, ("A", 1, "", 1), ("B", 1, "", 1), ("A", 1, "", 2), ("B", 2, "", 2)
    )
    table = IncrementalPopularityTable(spark, str(tmp_path))
    table.merge(transactions_df.filter("batch_no = 1"), 1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "upsert", lambda *_: 1 / 0)
        table.merge(transactions_df.filter("batch_no = 2"), 2)

    table = IncrementalPopularityTable(spark, str(tmp_path))
    with pytest.raises(ValueError, match="unfinished"):
        table.merge(transactions_df, 3)
    assert_rows_equal(
        table.merge_all(transactions_df), [("A", 1, 1, 1), ("B", 2, 1, 2)]
    )
    table.merge(transactions(spark, ("C", 9, "", 1)), 1)
    assert_rows_equal(table.read(), [("A", 1, 1, 1), ("B", 2, 1, 2)])


def test_coreset_merge_resumes_and_ignores_replays(spark, tmp_path):
    points = generate_clustered_points(1, 200)
    points_df = point_table(spark, points, batch_no=points.ids % 3)
    expected = collect_rows(
        IncrementalCoresetTable(spark, str(tmp_path / "once"), 5, 2).merge_all(
            points_df
        )
    )
    IncrementalCoresetTable(spark, str(tmp_path / "twice"), 5, 2).merge_all(
        points_df.filter("batch_no < 2")
    )
    assert_rows_equal(
        IncrementalCoresetTable(spark, str(tmp_path / "twice"), 5, 2).merge_all(
            points_df
        ),
        expected,
    )


def test_each_merge_reads_only_its_batch_partition(spark, tmp_path, monkeypatch):
    points = generate_clustered_points(1, 90)
    source_df = point_table(spark, points, batch_no=points.ids % 3)
    source_df = source_df.selectExpr("*", "'A' AS product_id", "id AS customer_id")
    for table in (
        IncrementalCoresetTable(spark, f"{tmp_path}/c", 5, 2),
        IncrementalPopularityTable(spark, f"{tmp_path}/p", 2),
    ):
        merge_calls, (tracked_df, rows_read) = record_calls(
            monkeypatch, table, "merge"
        ), with_read_counter(source_df)
        table.merge_all(tracked_df)
        partition_dirs = [
            {path.split("/")[-2] for path in call[0].inputFiles()}
            for call in merge_calls
        ]
        assert partition_dirs == [{"batch_no=0"}, {"batch_no=1"}, {"batch_no=2"}]
        assert rows_read.value == len(points)


def test_ledger_avoids_shuffle_and_survives_dropped_catalog_table(spark, tmp_path):
    def make_pairs(count):
        return spark.range(count).selectExpr(
            "string(id % 7) AS product_id", "id AS customer_id"
        )

    path = str(tmp_path / "it's here")
    assert PairLedger(spark, path, buckets=3).add(make_pairs(50), 1).count() == 50
    for table in spark.catalog.listTables(pattern="pair_ledger_*"):
        spark.sql(f"DROP TABLE {table.name}")
    new_pairs_df = PairLedger(spark, path, buckets=5).unseen(make_pairs(60))
    assert physical_plan(new_pairs_df).count("Exchange") == 1
    assert_rows_equal(
        new_pairs_df.select("customer_id"),
        [(customer_id,) for customer_id in range(50, 60)],
    )


def test_stored_coreset_is_reused_only_for_same_input(spark, tmp_path, monkeypatch):
    coreset_calls = record_calls(monkeypatch, clustering, "coreset")
    for points, expected_builds in (
        (SPREAD_POINTS, 1),
        (SPREAD_POINTS, 1),
        (SPREAD_POINTS[4:], 2),
    ):
        centers_df = write_centers(point_table(spark, points), 3, 2, 1, str(tmp_path))
        assert_rows_equal(
            centers_df.select("center_id"), zip(brute.two_round(points, 3, 2, 1)[0].ids)
        )
        assert len(coreset_calls) == expected_builds


def test_clustering_resumes_from_stored_coreset(spark, tmp_path):
    points_df = point_table(spark, SPREAD_POINTS)
    load_or_build_coreset(points_df, 3, 2, 1, str(tmp_path), input_id="wide")
    centers_df = write_centers(
        fail_on_evaluation(points_df), 3, 2, 1, str(tmp_path), input_id="wide"
    )
    assert_rows_equal(centers_df.select("center_id"), [(0,), (5,), (9,)])


def test_assignments_are_partitioned_by_cluster(spark, tmp_path):
    points_df, rows_read = with_read_counter(point_table(spark, SPREAD_POINTS))
    assert write_cluster_assignments(points_df, 3, 2, 1, str(tmp_path)).count() == 16
    assert rows_read.value == 3 * 16
    assert len(list(tmp_path.glob("members/*/center_pos=*"))) == 3
    assert_rows_equal(
        read_stored_table(spark, tmp_path / "outliers").select("id"), [(14,), (15,)]
    )


def test_saved_model_flags_novel_points(spark, tmp_path):
    points_df = point_table(spark, SPREAD_POINTS)
    NoveltyModel.fit(points_df, 3, 2, 1).save(str(tmp_path))
    novel_df = (
        NoveltyModel.load(spark, str(tmp_path)).score(points_df).filter("is_novel")
    )
    assert_rows_equal(novel_df.select("id"), [(14,), (15,)])
    NoveltyModel.fit(points_df.limit(0), 3, 2, 1).save(str(tmp_path))
    assert NoveltyModel.load(spark, str(tmp_path)).score(points_df).isEmpty()
