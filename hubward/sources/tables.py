"""Schemas and loaders for the Parquet tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

# Explicit schemas skip schema inference; the schema of any unlisted table is inferred.
_TEXT_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"
SCHEMAS = {
    "retail_rows": """
        invoice_no STRING, product_id STRING, description STRING, quantity INT,
        sold_at TIMESTAMP_NTZ, unit_price DOUBLE, customer_id BIGINT, country STRING,
        received_at TIMESTAMP_NTZ, batch_no INT""",
    "report_requests": "request_id BIGINT, top_h INT, country STRING",
    "retail_text": _TEXT_SCHEMA,
    "feature_text": _TEXT_SCHEMA,
    "location_text": _TEXT_SCHEMA,
    "feature_points": """
        point_id BIGINT, point ARRAY<DOUBLE>, measured_at TIMESTAMP_NTZ,
        received_at TIMESTAMP_NTZ, batch_no INT""",
    "plan_centers": "center_id BIGINT, plan_name STRING, center ARRAY<DOUBLE>",
    "pickups": """
        pickup_id BIGINT, city_id BIGINT, driver_id BIGINT, point ARRAY<DOUBLE>, weight BIGINT,
        picked_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ""",
    "sites": "site_id BIGINT, city_id BIGINT, point ARRAY<DOUBLE>",
    "demand_points": "point_id BIGINT, point ARRAY<DOUBLE>, weight BIGINT",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))
