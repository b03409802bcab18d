"""Landing tables read as streams of new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelhouse.sources.schemas import LANDING_SCHEMA


def landing_stream(
    spark: SparkSession,
    directory: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of landed rows from Parquet files arriving in ``directory``.

    ``file_pattern`` keeps only matching file names (``video_responses.parquet``
    when one folder holds several tables).  Files are taken in arrival order,
    ``max_files_per_trigger`` at a time.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch as its own ``epoch`` partition, replacing a replay of it."""
    from pyspark.sql import functions as F
    (
        df.withColumn("epoch", F.lit(epoch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )
