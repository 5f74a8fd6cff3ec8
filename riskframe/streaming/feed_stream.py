"""The feed parser as a Structured Streaming query.

Feed files arriving in a folder are read as a stream and parsed with the same column
expressions as the batch job; bureau, point-of-sale and reject records go to one Parquet file
sink partitioned by ``output``. The file sink commits each micro-batch through its metadata
log and the query keeps its progress in the checkpoint folder, so a restarted query resumes
after the last committed batch and a replayed batch is never visible twice. Lines are
independent, so late or out-of-order arrivals need no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..plans.output import unsorted_partitions
from ..sources import feed

FEED_SCHEMA = StructType([
    StructField("file", StringType()),
    StructField("line_no", LongType()),
    StructField("received_at", TimestampType()),
    StructField("line", StringType()),
])


def start_feed_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                      file_glob: str | None = None, files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Start the streaming parser over Parquet feed files in ``source_dir``.

    ``file_glob`` restricts the files read (for a folder shared with other tables). With
    ``available_now`` the query processes what is there and stops; otherwise it keeps running.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    outputs = feed.feed_outputs(reader.parquet(source_dir))
    writer = (outputs.writeStream.format("parquet").partitionBy("output")
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with unsorted_partitions(spark, feed.OPEN_FILES):  # a query keeps the settings that it starts with
        return writer.start(output_dir)


def read_stream_output(spark: SparkSession, output_dir: str, kind: str) -> DataFrame:
    """Rows of one output kind ('bureau', 'pos' or 'reject') committed so far by the stream."""
    outputs = spark.read.parquet(output_dir)
    select = {"bureau": feed.bureau_rows, "pos": feed.pos_rows, "reject": feed.reject_rows}[kind]
    return select(outputs)
