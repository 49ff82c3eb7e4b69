"""Tests for text readers, stored tables and scratch directories. Malformed lines are synthetic."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hubward.errors import MalformedLinesError
from hubward.operators.sizing import local_table
from hubward.settings import session_settings
from hubward.sources.folders import materialize, scratch_folder
from hubward.sources.points import open_points, read_points
from hubward.sources.stored import StoredTable
from hubward.sources.text import write_text_files
from hubward.sources.transactions import read_transactions
from tests.support import assert_rows_equal, evict_cached_blocks


def test_ids_follow_line_order_across_input_splits(spark, tmp_path):
    expected, rejected = [], []
    for name, n_lines in [
        ("a b+c.txt", 700),
        ("b.txt", 3),
        ("c.txt.gz", 150),
        ("d.txt", 900),
    ]:
        lines = []
        for line_no in range(n_lines):
            if line_no % 50 == 7:
                lines.append("n/a,1")
                rejected.append((name, line_no, "n/a,1", "not_numeric"))
            else:
                lines.append(f"{len(expected)}, {line_no}")
                expected.append(
                    (len(expected), [len(expected), line_no], 2, name, line_no)
                )
        content = "\r\n".join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    small_splits = {
        "spark.sql.files.maxPartitionBytes": 1500,
        "spark.sql.files.openCostInBytes": 0,
    }
    with session_settings(spark, small_splits), open_points(
        spark, str(tmp_path)
    ) as files:
        assert (files.n_points, files.n_rejected) == (len(expected), len(rejected))
        assert_rows_equal(files.points, expected)
        assert_rows_equal(files.rejected, rejected)
        assert evict_cached_blocks(spark)
        assert_rows_equal(files.points, expected)


def test_write_text_files_preserves_file_names_and_line_order(spark, tmp_path):
    names = ["", "007", "a/b c+d~e%41.csv", "売上" * 12]
    rows = [(-i, names[i % 4], f"{i}") for i in range(80)]
    lines_df = local_table(spark, rows, "line_id LONG, file_name STRING, line STRING")
    with open_points(
        spark, write_text_files(lines_df, str(tmp_path / "files"), parts=7)
    ) as files:
        sorted_rows = enumerate(sorted(rows, key=lambda row: (row[1], row[0])))
        expected = [
            (i, [float(text)], 1, name, i % 20) for i, (_, name, text) in sorted_rows
        ]
        assert_rows_equal(files.points, expected)


def test_read_points_defaults_to_most_common_dimension(spark, tmp_path):
    path = tmp_path / "points.txt"
    path.write_text("1,2,3\n1,2\n-50, -50,,")
    assert_rows_equal(
        read_points(spark, str(path), strict=False), [(0, [1, 2]), (1, [-50, -50])]
    )
    assert_rows_equal(
        read_points(spark, str(path), dim=3, strict=False), [(0, [1, 2, 3])]
    )
    with pytest.raises(MalformedLinesError, match=r"points.txt \(wrong_dim\)"):
        read_points(spark, str(path))


def test_strict_read_rejects_header_row(spark, tmp_path):
    path = tmp_path / "sales.csv"
    header = "no,product,text,quantity,date,price,customer,country"
    path.write_text(f"{header}\n1,A,x,+4,x,x,007,Italy\n")
    transactions_df = read_transactions(spark, str(path), strict=False)
    assert_rows_equal(transactions_df, [("sales.csv", "A", 4, 7, "Italy")])
    with pytest.raises(MalformedLinesError, match="bad_quantity"):
        read_transactions(spark, str(path))


def pairs(spark, *rows):
    return local_table(spark, rows, "key INT, value INT").coalesce(1)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).replace(pairs(spark, (1, 1)))
    with pytest.raises(PySparkException):
        table.replace(spark.range(3).filter(F.assert_true(F.col("id") < 2).isNull()))
    assert_rows_equal(table.read(), [(1, 1)])
    assert_rows_equal(table.replace(pairs(spark, (2, 2))).read(), [(2, 2)])


def test_upserts_survive_replays_and_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=["key"])
    expected = {}
    for version in range(-2, 17):
        table.upsert(pairs(spark, (version % 5, version)), version).drop_superseded()
        expected[version % 5] = version
    table.upsert(pairs(spark, (1, 999)), 16)
    assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(table.read(before=16), (expected | {1: 11}).items())
    assert table.versions() == [14, 15, 16]
    with pytest.raises(ValueError, match="older"):
        table.upsert(pairs(spark, (1, 999)), 3)


def test_accumulate_writes_only_keys_in_batch(spark, tmp_path):
    batches = [[(1, 5), (1, 7), (2, 4)], [(1, None), (3, 9)], [(3, 1)]]
    for version, rows in [*enumerate(batches), (1, batches[1])]:
        metrics_df = pairs(spark, *rows).selectExpr(
            "key", "value AS a", "value AS b", "value AS c"
        )
        table = StoredTable(spark, str(tmp_path), key=["key"])
        table.accumulate(metrics_df, {"a": "sum", "b": "min", "c": "max"}, version)
    assert_rows_equal(table.read(), [(1, 12, 5, 7), (2, 4, 4, 4), (3, 10, 1, 9)])
    assert_rows_equal(table.read_version(2), [(3, 10, 1, 9)])


def test_drop_superseded_removes_only_versions_from_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    StoredTable(spark, str(tmp_path)).replace(pairs(spark, (0, 0)))
    table = StoredTable(spark, str(tmp_path))
    for value in range(4):
        table.replace(pairs(spark, (0, value))).drop_superseded()
    assert table.versions() == [1, 4, 5]
    assert (tmp_path / "notes.txt").exists()


def test_scratch_data_is_stored_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(scratch_folder(spark, "test")).parent == Path(checkpoint_dir)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert len(set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints) == 1


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")
