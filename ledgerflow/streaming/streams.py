"""Structured Streaming jobs over landed files.

Every stream reads new files with a declared schema, keeps its progress in a
checkpoint folder and runs with ``availableNow``: it processes what has landed,
then stops, so a scheduler can run it like a batch job. Restarting with the
same checkpoint never reprocesses a file (the file source records the files it
has taken) and sinks are exactly-once (the Parquet sink commits through its
metadata log; ``foreachBatch`` sinks overwrite one folder per batch id, so a
replayed batch rewrites the same rows).

State: deduplication and per-(day, customer) aggregation keep their keys in
the state store without a watermark, because late rows of any age must still
count. For large deployments use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.analytics.operations import enrich_events, event_hourly_counts
from ledgerflow.operators.versions import latest_versions, merge_into, read_current
from ledgerflow.sinks.files import write_parquet

EVENT_SCHEMA = (
    "event_id BIGINT, event_time TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, customer_id BIGINT, "
    "session_id STRING, event_type STRING, product_id BIGINT, page STRING, device STRING, properties STRING"
)
ORDER_LINE_STREAM_SCHEMA = (
    "order_id BIGINT, line_no INT, customer_id BIGINT, order_date TIMESTAMP_NTZ, product_id BIGINT, "
    "product_category STRING, product_name STRING, quantity INT, unit_price DOUBLE, total_amount DOUBLE, "
    "order_status STRING, shipping_address STRING, payment_method STRING, updated_at TIMESTAMP_NTZ"
)


def read_stream(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New files under ``source`` (a folder or glob), oldest first, with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def run_landed(writer, path: str | None = None) -> None:
    """Run a stream over everything that has landed, then stop."""
    query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedup_events(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Write each event id once, however late or often it is delivered; return the output.

    Every event id is remembered for good, so an event in a file that lands
    late is never taken for a repeat.
    """
    events = read_stream(spark, source, EVENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    writer = events.dropDuplicates(["event_id"]).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    run_landed(writer, output_path)
    return spark.read.schema(EVENT_SCHEMA).parquet(output_path)


def ingest_events(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean and enrich every delivered event with its catalog category, each file once.

    The catalog is a static table joined to the stream (broadcast after a
    size check); the output is partitioned by event date.
    """
    events = read_stream(spark, source, EVENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    enriched = enrich_events(events, catalog.select("product_id", "category"))
    writer = (
        enriched.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).partitionBy("event_date")
    )
    run_landed(writer, output_path)
    return spark.read.parquet(output_path).select(*enriched.columns)


COUNTED_SCHEMA = "event_id BIGINT, event_time TIMESTAMP_NTZ, event_type STRING, customer_id BIGINT, session_id STRING"
HOURLY_SCHEMA = "window_start TIMESTAMP_NTZ, event_type STRING, events BIGINT, customers BIGINT, sessions BIGINT"


def hourly_event_counts(
    spark: SparkSession, source: str, state_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct events, customers and sessions per event-time hour and type.

    The state has two tables in buckets by day: the events seen, each once, and the
    counts. A batch adds its events to their days and counts just those days again, so
    late events correct their own hours and a run never reads days that got nothing new.
    Events without a time aren't counted.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        merge_into(session, f"{state_path}/events", batch, ["event_id"], ["event_time"], bucket_col=F.to_date("event_time"))
        days = batch.where(F.col("event_time").isNotNull()).select(F.to_date("event_time").cast("string")).distinct()
        touched = read_current(session, f"{state_path}/events", COUNTED_SCHEMA, [r[0] for r in days.collect()])
        if touched is not None:
            # Counts of an hour only ever grow, so the row with the most events is the newest.
            merge_into(session, f"{state_path}/counts", event_hourly_counts(touched), ["window_start", "event_type"],
                       ["events"], bucket_col=F.to_date("window_start"))

    events = read_stream(spark, source, EVENT_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    counted = events.select("event_id", "event_time", "event_type", "customer_id", "session_id")
    run_landed(counted.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count))
    counts = read_current(spark, f"{state_path}/counts", HOURLY_SCHEMA)
    return spark.createDataFrame([], HOURLY_SCHEMA) if counts is None else counts


def _batch_writer(updates_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch id: a replayed batch overwrites its own folder with the same rows.
        write_parquet(batch, f"{updates_path}/batch_id={batch_id:012d}")

    return write


DAY_CUSTOMER_SCHEMA = (
    "sale_date DATE, customer_id BIGINT, _orders BIGINT, _revenue DOUBLE, _amounts BIGINT, batch_id BIGINT"
)


def daily_sales_stream(
    spark: SparkSession, source: str, results_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the completed daily sales summary current as order lines arrive.

    The stream aggregates per (day, customer) in Spark's state store and
    appends the changed keys of each micro-batch to a results log, one folder
    per batch id (a replayed batch rewrites its own folder). The summary takes
    the newest value of every key, so exact distinct customers per day are a
    plain count and a late row changes only its own day. Each batch writes only
    what changed; the log can be folded into a bucketed table with
    ``merge_into`` when it grows long.
    """
    lines = read_stream(spark, source, ORDER_LINE_STREAM_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    per_key = (
        lines.where(F.col("order_status") == "Completed")
        .groupBy(F.to_date("order_date").alias("sale_date"), "customer_id")
        .agg(
            F.count("order_id").alias("_orders"),
            F.sum("total_amount").alias("_revenue"),
            F.count("total_amount").alias("_amounts"),
        )
    )
    writer = (
        per_key.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(results_path))
    )
    run_landed(writer)
    return daily_summary_from_updates(spark, results_path)


def daily_summary_from_updates(spark: SparkSession, updates_path: str) -> DataFrame:
    """The daily summary from the newest emitted value of every (day, customer)."""
    updates = spark.read.schema(DAY_CUSTOMER_SCHEMA).parquet(updates_path)
    current = latest_versions(updates, ["sale_date", "customer_id"], ["batch_id"])
    return (
        current.groupBy("sale_date")
        .agg(
            F.sum("_orders").cast("long").alias("total_orders"),
            F.sum("_revenue").alias("total_revenue"),
            F.try_divide(F.sum("_revenue"), F.sum("_amounts")).alias("avg_order_value"),
            F.count("customer_id").alias("unique_customers"),
        )
        .orderBy("sale_date")
    )
