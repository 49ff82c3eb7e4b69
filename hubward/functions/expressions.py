"""Small aids for building expressions."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: Sequence, data_type: str) -> Column:
    """Nested lists and dicts of numbers or text as one literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def pushdown_barrier_sql(value: str) -> str:
    """Pass a costly SQL value through a generator, so that later filters do not redo it."""
    return f"explode(array({value}))"


def least_sql(values: Sequence[str]) -> str:
    """The least of any number of doubles. Nulls are skipped, and it is null if none is left."""
    if len(values) > 1:
        return f"least({', '.join(values)})"
    return values[0] if values else "double(NULL)"


def case_sql(
    subject: str, branches: Iterable[tuple[object, object]], data_type: str
) -> str:
    """The result of the first branch whose value equals ``subject``, or else null."""
    cases = " ".join(f"WHEN {value} THEN {result}" for value, result in branches)
    return f"CAST({f'CASE {subject} {cases} END' if cases else 'NULL'} AS {data_type})"
