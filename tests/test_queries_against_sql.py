"""Each query with a reference SQL statement returns the same schema and rows as that statement."""

import importlib
import inspect
import re

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal

QUERY_MODULES = ["files", "retail", "scoring", "coverage", "clustering", "streams"]
# Floating-point means depend on summation order, so these queries are compared with a tolerance.
AVERAGING_QUERIES = {"cluster_profile"}
SPARK_TYPES = {"VARCHAR": "STRING", "TIMESTAMP": "TIMESTAMP_NTZ"}


def queries_with_sql():
    for module_name in QUERY_MODULES:
        sql_module = importlib.import_module(f"hubward.plans.{module_name}_sql")
        module = importlib.import_module(f"hubward.plans.{module_name}")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(tables, query, sql):
    result_df = tables.run(query)
    expected = tables.duck.sql(sql)
    dtypes = (SPARK_TYPES.get(str(dtype), dtype) for dtype in expected.types)
    fields = (
        f"`{name}` {dtype}"
        for name, dtype in zip(expected.columns, dtypes, strict=True)
    )
    expected_schema = StructType.fromDDL(
        re.sub(r"(\w+)\[\]", r"ARRAY<\1>", ", ".join(fields))
    )
    assert result_df.schema.simpleString() == expected_schema.simpleString()
    assert_rows_equal(
        result_df,
        expected.fetchall(),
        1e-9 if query.__name__ in AVERAGING_QUERIES else 0,
    )
