"""Helpers for building small test DataFrames and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pytest

from hubward.operators.points import as_centers, valid_points
from hubward.operators.sizing import local_table
from tests.brute_force import Points


class Tables:
    def __init__(self, spark, folder):
        self._spark, self.folder = spark, folder
        self.duck = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self.duck.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")

    def run(self, query):
        return query(self._spark, self.folder)

    def sql(self, query):
        return self.duck.sql(query).fetchall()

    def points(self, query):
        """Run a SQL query that selects an id, a point and an optional weight, and return Points."""
        return Points.of(self.sql(query))

    def groups(self, query):
        """Return Points grouped by the query's leading key column, excluding null keys."""
        rows_by_key = {}
        for key, *row in self.sql(query):
            rows_by_key.setdefault(key, []).append(row)
        return {
            key: Points.of(rows) for key, rows in rows_by_key.items() if key is not None
        }


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def _sort_key(row):
    def round_float(value):
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return [(value is not None, round_float(value)) for value in row]


def assert_rows_equal(actual, expected, tolerance=0.0):
    """Assert that rows are equal, ignoring order, with an optional relative float tolerance."""
    actual = collect_rows(actual) if hasattr(actual, "collect") else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if tolerance:
            expected_row = tuple(
                pytest.approx(x, tolerance) if type(x) is float else x
                for x in expected_row
            )
        assert actual_row == expected_row


def point_table(spark, points, partitions=3, **extra_columns):
    """Build a DataFrame of weighted points with optional extra BIGINT columns."""
    values = [points.ids.tolist(), points.xs.tolist(), points.weights.tolist()]
    values += [list(column) for column in extra_columns.values()]
    schema = "id LONG, point ARRAY<DOUBLE>, weight LONG" + "".join(
        f", {c} LONG" for c in extra_columns
    )
    df = local_table(spark, zip(*values, strict=True), schema).coalesce(partitions)
    return valid_points(df, points.xs.shape[1])


def center_table(spark, points, **extra_columns):
    return as_centers(point_table(spark, points, **extra_columns).drop("weight"))


def generate_clustered_points(seed, count, dim=2, step=0.25):
    """Generate clustered points with outliers and one heavily duplicated position.

    Coordinates are snapped to a grid so that distance ties are common.
    """
    rng = np.random.default_rng(seed)
    centers = np.random.default_rng(0).uniform(-20, 20, (4, dim))
    xs = centers[rng.integers(0, 4, count)] + rng.standard_t(2, (count, dim))
    xs[rng.random(count) < 0.2] = centers[0]
    ids = rng.choice(10 * count, count, replace=False) - 3 * count
    return Points.of(
        zip(ids, np.round(xs / step) * step, rng.integers(0, 5, count), strict=True)
    )


def evict_cached_blocks(spark):
    """Unpersist all cached RDDs without updating query plans, simulating loss of all executors."""
    cached_rdds = list(spark.sparkContext._jsc.getPersistentRDDs().values())
    for rdd in cached_rdds:
        rdd.unpersist(True)
    return len(cached_rdds)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def record_calls(monkeypatch, target, name):
    """Spy on a function and return a list that records each call's positional arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
