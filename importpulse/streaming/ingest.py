"""Structured Streaming loads: dump files and late batches as they arrive.

Every stream keeps its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch. Micro-batches write whole partitions
keyed by what they read (the source file, or the micro-batch id), so a batch
that is replayed after a failure replaces its own output instead of adding it
again. `trigger(availableNow=True)` processes what has arrived and stops,
which suits a scheduled run; a long-running stream uses a processing-time
trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from importpulse.functions import extract as X
from importpulse.operators import extract as E
from importpulse.operators import merge as M
from importpulse.plans import loads as L
from importpulse.sources import warehouse as W
from importpulse.sources.tables import DUMP_LINES, KEY, PAIR, RECEIVED_USAGE

FILE_USAGE, ALERTS, STREAM_TOTALS = W.FILE_USAGE, W.ALERTS, W.STREAM_TOTALS

def dump_text_stream(spark: SparkSession, dump_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Dump files (commits_YYYY-MM-DD.json) arriving in a folder, read by line.

    Columns: file_name, value. Files must be moved in complete: lines appended
    to a file already read are not picked up.
    """
    return (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(dump_dir)
        .select(F.col("_metadata.file_name").alias("source_file"), "value")
        .withColumn("file_name", F.col("source_file"))
    )


def table_stream(
    spark: SparkSession, folder: str, table: str, schema: T.StructType, files_per_trigger: int = 1
) -> DataFrame:
    """Parquet files of a table (`<table>*.parquet` in `folder`) as they arrive."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", f"{table}*.parquet")
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )


def dump_table_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    return table_stream(spark, folder, "dump_lines", DUMP_LINES, files_per_trigger)


def received_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    return table_stream(spark, folder, "received_usage", RECEIVED_USAGE, files_per_trigger)


def _records(lines: DataFrame) -> DataFrame:
    """Import records of streamed dump lines, keeping the source file."""
    dated = lines.select("source_file", X.dump_date("file_name").alias("commit_date"), "value")
    docs = E.parse_documents(E.repair_mongo_json(dated))
    files = E.detect_language(E.explode_changed_files(docs))
    changes = E.extract_import_changes(files)
    return changes.select(
        "source_file",
        "commit_date",
        X.cut_language("language_name").alias("language_name"),
        X.cut_import("import_name").alias("import_name"),
        "usage_count",
    )


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_new_dumps(spark: SparkSession, lines: DataFrame, warehouse: str, checkpoint: str) -> None:
    """Load each arriving dump file once: net usage, catalog, summary and totals.

    Each micro-batch stores the net usage of its files by (day, file), then
    rebuilds those days of the stored net usage from all their files, extends
    the catalog and replaces the days' summary and totals.
    """

    def load_batch(batch: DataFrame, epoch: int) -> None:
        usage = _records(batch).groupBy("source_file", *KEY).agg(
            F.sum("usage_count").cast("bigint").alias("usage_count")
        )
        parts = [
            (r.commit_date, r.source_file)
            for r in batch.select(X.dump_date("file_name").alias("commit_date"), "source_file")
            .distinct()
            .collect()
        ]
        parts = [(d, f) for d, f in parts if d is not None]
        if not parts:
            return
        W.write_partitions(usage, warehouse, FILE_USAGE, replace=parts)
        days = sorted({d.isoformat() for d, _ in parts})
        day_usage = M.sum_by_key(W.read_days(spark, warehouse, FILE_USAGE, days))
        W.write_daily_partition(day_usage, warehouse, days, "loaded_usage")
        L.extend_catalog(spark, L.serve_days(spark, warehouse, days), warehouse, days)
        L.daily_rollups(spark, warehouse, days)

    _run(lines.writeStream.foreachBatch(load_batch), checkpoint)


def stream_language_totals(lines: DataFrame, warehouse: str, checkpoint: str) -> None:
    """Keep per-language daily net totals current as dump files arrive.

    A stateful streaming aggregation: its state (one row per language and day)
    lives in the checkpoint, so a restart counts no file twice. Each
    micro-batch writes the complete, small totals table.
    """
    totals = _records(lines).groupBy("language_name", "commit_date").agg(
        F.sum("usage_count").cast("bigint").alias("total_daily_usage")
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(W.table_path(warehouse, STREAM_TOTALS))

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def stream_new_import_alerts(lines: DataFrame, warehouse: str, checkpoint: str) -> None:
    """Alert once for each pair that the catalog lacks, when it first arrives.

    A streaming aggregation keeps each pair's earliest dump day. Of the pairs a
    micro-batch brings, those not in the catalog as it stood before any alert
    are stored once, under the micro-batch that met them first, and appended to
    the catalog. If a later file is of an earlier day, that day is stored apart.
    Replaying a micro-batch replaces its own partitions.
    """
    first_days = _records(lines).groupBy(*PAIR).agg(F.min("commit_date").alias("first_date"))

    def alert(batch: DataFrame, epoch: int) -> None:
        catalog = W.read_stored(spark_of(batch), warehouse, "imports")
        base = catalog.where(~F.col("batch").startswith("alert-"))
        missing = batch.join(base.select(*PAIR), PAIR, "left_anti")
        known = _alert_days(spark_of(batch), warehouse).where(F.col("epoch") < epoch)
        known = known.groupBy(*PAIR).agg(F.min("first_date").alias("known_date"))
        found = missing.join(known, PAIR, "left").withColumn("epoch", F.lit(epoch).cast("long"))
        W.write_partitions(found.where("first_date < known_date"), warehouse, W.EARLIER_DAYS, replace=[(epoch,)])
        W.write_partitions(found.where("known_date is null"), warehouse, ALERTS, replace=[(epoch,)])
        first_time = (
            W.read_partitions(spark_of(batch), warehouse, ALERTS, "epoch", [epoch])
            .select(*PAIR)
            .withColumn("batch", F.lit(f"alert-{epoch}"))
        )
        W.write_partitions(first_time, warehouse, "imports", replace=[(f"alert-{epoch}",)])

    _run(first_days.writeStream.outputMode("update").foreachBatch(alert), checkpoint)


def _alert_days(spark: SparkSession, warehouse: str) -> DataFrame:
    return W.read_stored(spark, warehouse, ALERTS).unionByName(W.read_stored(spark, warehouse, W.EARLIER_DAYS))


def import_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every alerted pair with the earliest dump day it was seen on."""
    return (
        _alert_days(spark, warehouse)
        .groupBy(*PAIR)
        .agg(F.min("first_date").alias("first_date"))
    )


def stream_received_merge(received: DataFrame, warehouse: str, checkpoint: str) -> None:
    """Merge each arriving late batch into the served usage; refresh summary and totals.

    A batch is named by its source file, so a file that is read again, in
    whatever micro-batch, replaces its earlier delivery.
    """

    def merge(batch: DataFrame, epoch: int) -> None:
        L.merge_late_batches(spark_of(batch), batch, warehouse, F.col("source_file"))

    _run(received.writeStream.foreachBatch(merge), checkpoint)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession
