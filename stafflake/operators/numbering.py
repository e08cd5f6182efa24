"""Global row numbering without moving all rows to a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stafflake.frames import materialize


def add_row_numbers(
    df: DataFrame, order_by: str, output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, ordered by a column of unique values.

    Rows are numbered within range partitions, then offset by the row count of earlier partitions.
    There is one range per shuffle partition, which bounds the size of the broadcast offset table.
    """
    partitioned = df.repartitionByRange(order_by)
    with_range_id = materialize(
        partitioned.withColumn("_range", F.spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        with_range_id.groupBy("_range")
        .count()
        .select("_range", offset.alias("_offset"))
    )
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(order_by))
    joined = with_range_id.join(F.broadcast(offsets), "_range")
    return joined.select(
        (F.col("_offset") + row_number + first - 1).alias(output_col), *df.columns
    )
