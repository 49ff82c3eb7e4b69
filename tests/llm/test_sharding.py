import itertools
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hubward.llm import queries, sharding
from hubward.llm.sharding import assign_shards, write_shards
from hubward.settings import session_settings
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

SIZE_SCHEMA = "doc_id BIGINT, bytes BIGINT"


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def cut(sizes, num_shards):
    """Yield the expected (shard, slot) for each row size, in input order."""
    next_slot, total = Counter(), max(sum(sizes), 1)
    for size, running_total in zip(sizes, itertools.accumulate(sizes), strict=True):
        shard = min(
            (2 * running_total - size) * num_shards // (2 * total), num_shards - 1
        )
        yield shard, next_slot[shard]
        next_slot[shard] += 1


def shard_by_size(df, num_shards):
    return assign_shards(df, num_shards, F.col("bytes"), [F.col("doc_id")])


def test_query_assigns_shards_by_cumulative_size(spark, corpus_folder, texts):
    payloads = [text.encode() for text in texts.values()]
    sizes = [len(payload) + 16 for payload in payloads]
    assignments = list(cut(sizes, 40))
    expected = [
        (doc_id, size, zlib.crc32(payload), "bytes", *assignment, None)
        for doc_id, size, payload, assignment in zip(
            texts, sizes, payloads, assignments, strict=True
        )
    ]
    assert_rows_equal(queries.balanced_shards(spark, corpus_folder), expected)
    for shard in range(40):
        shard_size = sum(
            size
            for size, assignment in zip(sizes, assignments, strict=True)
            if assignment[0] == shard
        )
        assert abs(shard_size - sum(sizes) / 40) <= max(sizes)


def test_duplicate_rows_are_distributed_across_partitions_and_shards(
    spark, monkeypatch
):
    recorded_totals = []
    original_totals_before = sharding._totals_before
    monkeypatch.setattr(
        sharding,
        "_totals_before",
        lambda t: recorded_totals.append(original_totals_before(t))
        or recorded_totals[0],
    )
    result = shard_by_size(documents(spark, [(7, 10)] * 800, schema=SIZE_SCHEMA), 4)
    assert_rows_equal(
        result, [(7, 10, shard, slot) for shard in range(4) for slot in range(200)]
    )
    assert max(b - a for a, b in itertools.pairwise(recorded_totals[0][1])) < 200
    assert_no_python_udfs(result)


@pytest.mark.parametrize(
    "sizes", [[None, -4, 5, 0, 5, 0], [0, 0], [1, 2**60, 1], [3], []]
)
def test_handles_edge_case_sizes(spark, sizes):
    rows = list(zip([None, *range(9)], sizes, strict=False))
    df = with_conflicting_columns(
        documents(spark, rows, schema=SIZE_SCHEMA), "SLOT", "first", "number"
    )
    assignments = cut([max(size or 0, 0) for size in sizes], 50)
    expected = [
        (*row, "clash", *assignment)
        for row, assignment in zip(rows, assignments, strict=True)
    ]
    assert_rows_equal(
        shard_by_size(df, 50).select("doc_id", "bytes", "size", "shard", "slot"),
        expected,
    )


def test_written_shards_read_back_in_order(spark, tmp_path):
    df = documents(spark, edge_case_documents()[:-1]).withColumn(
        "bytes", F.octet_length("text")
    )
    result = shard_by_size(df, 3)
    write_shards(result, str(tmp_path / "out"))
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    written_texts = [
        text for path in files for text in pq.read_table(path)["text"].to_pylist()
    ]
    assert written_texts == [
        row.text for row in result.orderBy("shard", "slot").collect()
    ]
    assert Counter(written_texts) == Counter(
        text for _, text in edge_case_documents()[:-1]
    )
