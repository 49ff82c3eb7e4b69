"""Bounded, deterministic stratified sampling for training small models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Oversample in the pre-filter so that sampling variance does not leave a class with too few rows.
_SURPLUS, _SPARE_ROWS = 1.5, 50
_HASH_RANGE = 2.0**64


def sample_per_class(
    df: DataFrame, label_column: str, rows_per_class: int, max_classes: int
) -> DataFrame:
    """Return up to ``rows_per_class`` distinct rows per label, taking the lowest 64-bit ``draw``.

    Rows are pre-filtered during the scan by a ``draw`` threshold derived from each class's size, so
    little more than the sample is shuffled. Rows with a null label are excluded. Raises
    ``ValueError`` if there are more than ``max_classes`` labels.
    """
    labeled = df.filter(F.isnotnull(label_column))
    class_counts = labeled.groupBy(label_column).agg(F.approx_count_distinct("draw"))
    sizes = dict(class_counts.limit(max_classes + 1).collect())
    if len(sizes) > max_classes:
        raise ValueError(f"{label_column} has more than {max_classes} values")
    if not sizes:
        return labeled
    target_rows = _SURPLUS * rows_per_class + _SPARE_ROWS
    rates = F.map_from_arrays(
        F.lit(list(sizes)), F.lit([target_rows / n for n in sizes.values()])
    )
    sampled = labeled.filter(
        F.col("draw") / _HASH_RANGE + 0.5 <= rates[F.col(label_column)]
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy(label_column).orderBy("draw", *df.columns)
    )
    return (
        sampled.withColumn("place", rank)
        .filter(F.col("place") <= rows_per_class)
        .drop("place")
    )
