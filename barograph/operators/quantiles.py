"""Exact percentiles of integer columns, without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barograph.functions.numbers import floor_div

_BAND_WIDTH = 4096


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: dict[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles of `value_col` for each group.

    `percentiles` maps output column names to percentages. Null values are ignored, and keys must
    not be null. Rows are first counted by value. The cumulative count is then computed in two
    steps: across fixed-width bands of values, and within each band.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("size"))
        .withColumn("band", floor_div(value_col, _BAND_WIDTH))
    )
    group_window = Window.partitionBy(*keys)
    band_offsets = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("size").alias("size"))
        .select(
            *keys,
            "band",
            (F.sum("size").over(group_window.orderBy("band")) - F.col("size")).alias(
                "below_band"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    band_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    cumulative_counts = value_counts.join(band_offsets, [*keys, "band"]).withColumn(
        "up_to_here", F.col("below_band") + F.sum("size").over(band_window)
    )

    def percentile(percent: int):
        return F.min(
            F.when(
                F.col("up_to_here") * 100 >= F.col("total") * percent, F.col(value_col)
            )
        )

    return cumulative_counts.groupBy(*keys).agg(
        *[percentile(p).alias(name) for name, p in percentiles.items()]
    )
