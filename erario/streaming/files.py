"""File stream sources, and trigger and checkpoint settings for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from erario import storage
from erario.schema import Columns, to_ddl


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    columns: Columns,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream files from ``source_dir`` and its subdirectories using an explicit schema."""
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source_dir, file_format)


def replay(df: DataFrame, staging_dir: str, num_batches: int = 3) -> DataFrame:
    """Write ``df`` to ``staging_dir`` and read it back as a stream for a backfill. Row order is not preserved."""
    spark = df.sparkSession
    bucket = pmod(xxhash64(*df.columns), lit(num_batches))
    df.withColumn("part", bucket).write.partitionBy("part").parquet(staging_dir)
    num_files = sum(
        storage.get_disk_usage(spark, f"{staging_dir}/part={i}")[0]
        for i in range(num_batches)
    )
    return read_file_stream(
        spark, staging_dir, dict(df.dtypes), ceil(num_files / num_batches)
    )


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming job.

    Without an ``interval`` such as ``"1 minute"``, the job processes all available data and stops.
    Restarting with the same ``checkpoint`` resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to ``write_batch``. Interrupted batches are replayed."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
