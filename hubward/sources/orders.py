"""Build transactions from the warehouse order tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def transactions_from_orders(
    lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame
) -> DataFrame:
    """Return one transaction per line item, with a negative quantity for returns.

    The nation table is joined first, so a filter on country reduces the input to every join.
    """
    customer_nations = customer.join(
        nation, F.col("c_nationkey") == F.col("n_nationkey")
    )
    customer_orders = orders.join(
        customer_nations, F.col("o_custkey") == F.col("c_custkey")
    )
    sign = F.when(F.col("l_returnflag") == "R", -1).otherwise(1)
    return lineitem.join(
        customer_orders, F.col("l_orderkey") == F.col("o_orderkey")
    ).select(
        F.col("l_partkey").cast("string").alias("product_id"),
        (sign * F.col("l_quantity")).alias("quantity"),
        F.col("o_custkey").alias("customer_id"),
        F.col("n_name").alias("country"),
    )
