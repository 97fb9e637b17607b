"""Structured Streaming ingestion of delivered results lines.

Lines are read as a file stream.  Each micro-batch is parsed with the same
JVM-side expressions as the batch ingestion and written by `foreachBatch`
into a folder named after the batch id: valid rows reduced to the batch's
winner per result key, and rejected lines with their reason.  Spark records
the batch's input in the checkpoint before running it and replays exactly
that input under the same id after a stop, so rewriting the batch's folder
makes the sink exactly-once: no row is lost or doubled across restarts.

The final table is the latest delivery per key over all batches; because
"latest" is decided by received_at and line number, not by arrival order,
lines landing late still lose to later deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescope.plans.merge import RESULT_NAMES, latest_per_key
from wavescope.sources.deliveries import QUARANTINE_DDL, classify_lines, distinct_lines, rejected_rows, typed_rows
from wavescope.sources import tables
from wavescope.spec import RESULT_DDL, RESULT_KEY

FEED_NAMES = (*RESULT_NAMES, "received_at", "line_no", "file_name")
LINES_DDL = "file_name string, line_no bigint, line string, received_at timestamp"


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(distinct_lines(batch)).persist()
        try:
            winners = latest_per_key(typed_rows(classified), RESULT_KEY, FEED_NAMES)
            winners.write.mode("overwrite").parquet(f"{out_dir}/feed/batch={batch_id}")
            rejected_rows(classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        finally:
            classified.unpersist()

    return write


def start_ingest_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Start the ingestion stream from the Parquet files of landed lines in
    folder `source` whose names match `file_glob`; its checkpoint lives in
    `out_dir`/_checkpoint.  Returns the StreamingQuery."""
    reader = spark.readStream.schema(LINES_DDL).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)
    writer = lines.writeStream.foreachBatch(_write_batch(out_dir)).option(
        "checkpointLocation", f"{out_dir}/_checkpoint"
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _batches(spark: SparkSession, out_dir: str, after: int) -> DataFrame:
    """Rows of the micro-batches after number `after`; folders of earlier ones
    are not read."""
    feed = spark.read.schema(f"{_feed_ddl()}, batch long").parquet(f"{out_dir}/feed")
    return feed.filter(F.col("batch") > after)


def compact(spark: SparkSession, out_dir: str) -> None:
    """Reduce the rows of all batches so far to one per result key, so that a
    reader need not go through the batches again.  Only batches since the last
    time are read, beside the compacted table."""
    path = f"{out_dir}/current"
    done = int(tables.table_fingerprint(spark, path) or -1)
    new = _batches(spark, out_dir, done)
    last = new.agg(F.max("batch")).first()[0]
    if last is not None:
        rows = new.drop("batch")
        if done >= 0:
            rows = rows.unionByName(tables.read_table(spark, path))
        tables.write_table(latest_per_key(rows, RESULT_KEY, FEED_NAMES), path, fingerprint=str(last))


def ingested_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest delivered row per result key over every batch so far, with
    its received_at: the compacted table with the batches since."""
    path = f"{out_dir}/current"
    done = int(tables.table_fingerprint(spark, path) or -1)
    rows = _batches(spark, out_dir, done).drop("batch")
    if done >= 0:
        current = tables.read_table(spark, path)
        if rows.isEmpty():
            return current.select(*RESULT_NAMES, "received_at")
        rows = rows.unionByName(current)
    return latest_per_key(rows, RESULT_KEY, RESULT_NAMES + ("received_at",))


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every rejected line over every batch so far, once however often it landed."""
    columns = [part.split()[0] for part in QUARANTINE_DDL.split(", ")]
    return spark.read.schema(QUARANTINE_DDL).parquet(f"{out_dir}/quarantine").select(*columns).distinct()


def _feed_ddl() -> str:
    return RESULT_DDL + ", received_at timestamp, line_no bigint, file_name string"


def run_ingest(
    spark: SparkSession, source: str, out_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every line available in folder `source` (resuming from the
    checkpoint of an earlier run in `out_dir`) and return the table."""
    query = start_ingest_stream(spark, source, out_dir, file_glob, True, max_files_per_trigger)
    query.awaitTermination()
    compact(spark, out_dir)
    return ingested_table(spark, out_dir)

