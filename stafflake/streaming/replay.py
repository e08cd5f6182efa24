"""Replay of a stored table through a streaming job, for example to backfill before going live."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stafflake import files
from stafflake.session import small_splits, unique_work_dir
from stafflake.sinks.parquet import write_unsorted
from stafflake.streaming.runtime import read_stream, run_until_idle

StartJob = Callable[[DataFrame], StreamingQuery]


def replay(df: DataFrame, start_job: StartJob, deliveries: int = 3) -> None:
    """Replay all rows through a job in ``deliveries`` batches, via a shared input directory.

    Rows are assigned to batches by hash, not in date order. The job stops after each batch and
    resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    work_dir = unique_work_dir(spark, "replay")
    staging_path = f"{work_dir}/waiting"
    input_path = f"{work_dir}/inbox"
    batched_df = df.withColumn(
        "delivery", F.pmod(F.xxhash64(*df.columns), F.lit(deliveries))
    )
    write_unsorted(batched_df, staging_path, "delivery")
    for delivery in range(deliveries):
        if files.exists(spark, f"{staging_path}/delivery={delivery}"):
            files.move(
                spark, f"{staging_path}/delivery={delivery}", f"{input_path}/{delivery}"
            )
        with small_splits(spark):
            run_until_idle(start_job(read_stream(spark, f"{input_path}/*", df.schema)))
