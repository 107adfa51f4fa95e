"""Station files ingested as they arrive, with Structured Streaming.

New Parquet files of station-file lines (``file_name``, ``line_no``, ``line``)
land in a folder during the season. Each micro-batch is parsed by the same
code as the batch job, and its daily rows and rejected files are written to a
folder named after the batch id. A batch replayed after a failure overwrites
its own folder, so the output holds every batch exactly once.

Every arriving file must carry whole station files: the header line and the
data lines of one station file are parsed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from trialframe.sources.weather import parse_weather_lines

LINE_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", IntegerType()), StructField("line", StringType())]
)


def ingest_weather_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Start the ingest of station-file lines arriving under ``source``.

    Daily rows go to ``<target>/daily/batch=<id>`` and files without data to
    ``<target>/rejects/batch=<id>``. With ``once`` the query processes what is
    there and stops; otherwise it polls for new files.
    """
    lines = spark.readStream.schema(LINE_SCHEMA).parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        daily, rejects = parse_weather_lines(batch)
        daily.write.mode("overwrite").parquet(f"{target}/daily/batch={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{target}/rejects/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
