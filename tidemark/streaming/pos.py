"""Point-of-sale streams: running hourly totals and watermark-bounded dedup."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.bronze import parse_pos_lines
from tidemark.operators.pos import SALE_KEY, valid_records, validated_sales
from tidemark.streaming import snapshots as snap

HOURLY_SCHEMA = ("store_id string, txn_date date, txn_hour int, sales bigint, units bigint, "
                 "revenue decimal(22,2)")
GROUP = ["store_id", "txn_date", "txn_hour"]
SALES_SCHEMA = ("order_id string, store_id string, item_id string, txn_ts timestamp, qty int, "
                "price decimal(10,2), amount decimal(12,2), payment_type string")
LATE_SCHEMA = ("file_path string, line_no int, order_id string, store_id string, item_id string, "
               "txn_ts timestamp, amount decimal(12,2), watermark timestamp")
LATE_COLUMNS = [field.split()[0] for field in LATE_SCHEMA.split(", ")]

#: Runs until all that is there has been read, then ends.
DRAIN = {"availableNow": True}
#: Waits for more data until it is stopped.
WAIT = {"processingTime": "0 seconds"}

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # State behind the watermark is evicted by the next batch with data, not by an empty one after each.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
#: On a mounted folder the default manager starts several processes for each small file it commits.
MOUNTED_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}


def stored_sales(spark: SparkSession, sales_table: str, before: int | None = None) -> DataFrame:
    """The sales that the batches before ``before`` (or all) have added, with ``txn_date``, their partition."""
    batches = [b for b in snap.snapshot_ids(spark, sales_table) if before is None or b < before]
    schema = f"{SALES_SCHEMA}, txn_date date"
    if not batches:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", sales_table)
            .parquet(*[f"{sales_table}/batch_id={b}" for b in batches]).drop("batch_id"))


def _first_seen(spark: SparkSession, sales: DataFrame, sales_table: str, batch_id: int) -> DataFrame:
    """The rows of ``sales`` (with ``txn_date``) whose sale is in no batch before ``batch_id``.

    A repeat has the same transaction time, so only the stored days on which
    ``sales`` has rows are searched; the cost does not grow with the history.
    """
    # One value per partition of the table, which a reader lists anyway.
    days = [r[0] for r in sales.select("txn_date").distinct().collect()]
    known = stored_sales(spark, sales_table, batch_id).where(F.col("txn_date").isin(days)).select(*SALE_KEY)
    return sales.join(known, [sales[c].eqNullSafe(known[c]) for c in SALE_KEY], "left_anti")


def _write_sales(sales: DataFrame, sales_table: str, batch_id: int) -> None:
    (sales.hint("rebalance", "txn_date").write.mode("overwrite").partitionBy("txn_date")
     .parquet(f"{sales_table}/batch_id={batch_id}"))


def start_sales(spark: SparkSession, lines: DataFrame, sales_table: str, checkpoint: str) -> StreamingQuery:
    """Append each new sale once to ``sales_table``, one ``batch_id`` folder per micro-batch.

    A sale that an earlier batch holds is a repeat.  A replayed batch rewrites
    its own folder, so it adds nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        sales = validated_sales(parse_pos_lines(batch)).withColumn("txn_date", F.to_date("txn_ts")).persist()
        try:
            _write_sales(_first_seen(spark, sales, sales_table, batch_id), sales_table, batch_id)
        finally:
            sales.unpersist()

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**DRAIN).start())


def _file_watermarks(records: DataFrame, before: DataFrame) -> DataFrame:
    """``file_path, watermark``: a day before the newest sale in earlier files of ``records`` or in ``before``."""
    files = (records.groupBy("file_path").agg(F.min("file_ts").alias("_ts"), F.max("txn_ts").alias("newest"))
             .unionByName(before.withColumn("_ts", F.lit("0001-01-01").cast("timestamp")), allowMissingColumns=True))
    # One row per landing file of a micro-batch.
    earlier = Window.orderBy("_ts", "file_path").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file_path", (F.max("newest").over(earlier) - F.expr("INTERVAL 1 DAY")).alias("watermark"))


def start_late_sales(spark: SparkSession, lines: DataFrame, folder: str, checkpoint: str,
                     trigger: dict = DRAIN) -> StreamingQuery:
    """Set aside sales that arrive more than a day behind the newest sale of earlier landing files.

    ``lines`` must bring whole landing files in the order of their arrival; a
    micro-batch may hold several, each with its own watermark.  ``folder`` gets three
    tables, each with a folder per batch: ``late``, the ``sales`` seen so far
    (a later copy is not a new arrival), and the ``newest`` transaction time.
    A batch reads only what earlier ones wrote, so a replayed one adds nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        records = valid_records(parse_pos_lines(batch)).persist()
        try:
            before = snap.latest_before(spark, f"{folder}/newest", batch_id, "newest timestamp")
            arrivals = (records.groupBy(*SALE_KEY)
                        .agg(F.min(F.struct("file_ts", "file_path", "line_no", "amount")).alias("_first"))
                        .select(*SALE_KEY, "_first.file_path", "_first.line_no", "_first.amount",
                                F.to_date("txn_ts").alias("txn_date")))
            new = _first_seen(spark, arrivals, f"{folder}/sales", batch_id).persist()
            _write_sales(new.drop("file_path", "line_no"), f"{folder}/sales", batch_id)
            late = (new.join(_file_watermarks(records, before), "file_path")
                    .where(F.col("txn_ts") < F.col("watermark")))
            snap.write_snapshot(late.select(*LATE_COLUMNS), f"{folder}/late", batch_id)
            new.unpersist()
            newest = before.unionByName(records.select(F.col("txn_ts").alias("newest"))).agg(F.max("newest").alias("newest"))
            snap.write_snapshot(newest, f"{folder}/newest", batch_id)
        finally:
            records.unpersist()

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def late_sales(spark: SparkSession, folder: str) -> DataFrame:
    """All sales that ``start_late_sales`` has set aside in ``folder``."""
    written = [f"{folder}/late/batch_id={b}" for b in snap.snapshot_ids(spark, f"{folder}/late")]
    return spark.read.schema(LATE_SCHEMA).parquet(*written) if written else spark.createDataFrame([], LATE_SCHEMA)


@contextmanager
def _state_on_disk(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Queries started within keep their state in RocksDB; a query takes its settings when it starts."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint)
    mounted = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"
    settings = STATE_SETTINGS | (MOUNTED_SETTINGS if mounted else {})
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_hourly_totals(spark: SparkSession, lines: DataFrame, totals_table: str,
                        checkpoint: str, trigger: dict = DRAIN) -> StreamingQuery:
    """Running sales, units and revenue per store, day and hour of the transaction.

    Sales are deduplicated with streaming state on all seven sale fields (exact,
    so re-landed files and repeated lines count once), aggregated with
    streaming state, and emitted in update mode: each micro-batch writes only
    the groups it changed, under its own number, and ``hourly_totals`` reads the
    newest totals of each group.  Late records update their own hour.  The state
    grows with every sale, so it is kept on disk instead of in memory.
    """
    sales = valid_records(parse_pos_lines(lines)).dropDuplicates(list(SALE_KEY))
    agg = sales.groupBy(F.col("store_id"), F.to_date("txn_ts").alias("txn_date"),
                        F.hour("txn_ts").alias("txn_hour")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("qty").cast("bigint").alias("units"),
        F.sum("amount").cast("decimal(22,2)").alias("revenue"))

    writer = (agg.writeStream.outputMode("update")
              .foreachBatch(lambda changed, batch_id: snap.write_snapshot(changed, totals_table, batch_id))
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    with _state_on_disk(spark, checkpoint):
        return writer.start()


def hourly_totals(spark: SparkSession, totals_table: str) -> DataFrame:
    """The current totals: of each group, those that the latest batch wrote."""
    if not snap.snapshot_ids(spark, totals_table):
        return spark.createDataFrame([], HOURLY_SCHEMA)
    written = spark.read.schema(f"{HOURLY_SCHEMA}, batch_id bigint").parquet(totals_table)
    measures = F.struct("sales", "units", "revenue")
    return written.groupBy(*GROUP).agg(F.max_by(measures, "batch_id").alias("last")).select(*GROUP, "last.*")


def start_dedup_within_watermark(spark: SparkSession, lines: DataFrame, out_table: str,
                                 checkpoint: str, delay: str = "1 day", trigger: dict = DRAIN) -> StreamingQuery:
    """Drop repeated sales on a stream, keeping state only within the watermark.

    A copy equals an earlier record in all seven sale fields.  State older than
    ``delay`` behind the largest transaction time seen is evicted, so a copy
    arriving later than that may pass again; every record within the delay
    appears exactly once.  The state lies on disk, as a busy day may not fit in
    memory.
    """
    sales = valid_records(parse_pos_lines(lines)).select(
        "order_id", "store_id", "item_id", "txn_ts", "qty", "price", "amount", "payment_type")
    deduped = sales.withWatermark("txn_ts", delay).dropDuplicatesWithinWatermark(list(SALE_KEY))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_table}/batch_id={batch_id}")

    writer = (deduped.writeStream.outputMode("append").foreachBatch(write)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    with _state_on_disk(spark, checkpoint):
        return writer.start()
