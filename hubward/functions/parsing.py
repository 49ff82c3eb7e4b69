"""Parse comma-separated lines into typed columns, with no quote handling or trailing empty fields.

Both parsers read the ``line`` column and add ``reason``, which is null for a valid line.
"""

from pyspark.sql import DataFrame

from hubward.functions.expressions import pushdown_barrier_sql

# Transaction line layout: the minimum field count and the zero-based indexes of the parsed fields.
TRANSACTION_FIELDS = 8
PRODUCT_FIELD = 1
QUANTITY_FIELD = 3
CUSTOMER_FIELD = 6
COUNTRY_FIELD = 7

TRANSACTION_ERROR_REASONS = ("short", "bad_quantity", "bad_customer")
POINT_ERROR_REASONS = ("blank", "not_numeric", "not_finite")

_TRIMMED_LINE_SQL = "if(endswith(line, ','), trim(TRAILING ',' FROM line), line)"
_FIELDS_SQL = f"split({_TRIMMED_LINE_SQL}, ',')"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"[+-]?(([0-9]++\.?[0-9]*+|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)"
_NON_NUMERIC_FIELD_PATTERN = rf"(\A|,)(?![ \t]*{_NUMBER_PATTERN}[ \t]*(,|\z))"
_BLANK_PATTERN = r"\A[ \t]*\z"
# List the digits instead of using a range, so the character class is matched with a single lookup.
_DECIMAL_CHARS_PATTERN = r"\A[0123456789,.eE \t+-]*\z"


def _parse_integer_sql(field_index: int) -> str:
    field_sql = f"get(_fields, {field_index})"
    return f"if({field_sql} RLIKE r'{_INTEGER_PATTERN}', try_cast({field_sql} AS INT), NULL)"


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Add ``product_id``, ``quantity``, ``customer_id``, ``country`` and ``reason``.

    String fields are kept verbatim. Integers must fit in 32 bits and have no surrounding whitespace.
    """
    reason_sql = f"""
        CASE WHEN size(_fields) < {TRANSACTION_FIELDS} THEN 'short'
             WHEN quantity IS NULL THEN 'bad_quantity'
             WHEN customer_id IS NULL THEN 'bad_customer' END"""
    return (
        lines.selectExpr("*", f"{pushdown_barrier_sql(_FIELDS_SQL)} AS _fields")
        .selectExpr(
            "*",
            f"get(_fields, {PRODUCT_FIELD}) AS product_id",
            f"{_parse_integer_sql(QUANTITY_FIELD)} AS quantity",
            f"{_parse_integer_sql(CUSTOMER_FIELD)} AS customer_id",
            f"get(_fields, {COUNTRY_FIELD}) AS country",
        )
        .selectExpr("*", f"{reason_sql} AS reason")
        .drop("_fields")
    )


def parse_points(lines: DataFrame) -> DataFrame:
    """Add ``point``, ``dim`` and ``reason``. Numbers may be padded with spaces and tabs.

    When a line contains only the characters used in decimal numbers, the cast accepts exactly the
    well-formed numbers, so valid lines need no per-field regex match.
    """
    numbers_sql = f"""
        if(line RLIKE r'{_DECIMAL_CHARS_PATTERN}', try_cast({_FIELDS_SQL} AS ARRAY<DOUBLE>), NULL)"""
    # Evaluates to null rather than false if a field could not be cast.
    overflow_sql = " OR ".join(
        f"array_contains(_numbers, double('{x}'))" for x in ("inf", "-inf")
    )
    reason_sql = f"""
        CASE WHEN point IS NOT NULL THEN NULL
             WHEN {_TRIMMED_LINE_SQL} RLIKE r'{_BLANK_PATTERN}' THEN 'blank'
             WHEN {_TRIMMED_LINE_SQL} RLIKE r'{_NON_NUMERIC_FIELD_PATTERN}' THEN 'not_numeric'
             ELSE 'not_finite' END"""
    return (
        lines.selectExpr("*", f"{pushdown_barrier_sql(numbers_sql)} AS _numbers")
        .selectExpr("*", f"if(NOT ({overflow_sql}), _numbers, NULL) AS point")
        .selectExpr("*", "array_size(point) AS dim", f"{reason_sql} AS reason")
        .drop("_numbers")
    )
