"""Streaming jobs over topic envelopes.

Every job takes its input (a streaming DataFrame of envelopes or the location of a landed table)
and a run folder (checkpoints, outputs and the control folder live there), runs until it has caught
up with the input, or as its trigger says until it is stopped, and returns the paths it wrote. Re-running a job on the same run folder resumes from its checkpoint: it neither loses
nor repeats rows or windows. Windowed jobs take the delay that they wait for late arrivals. A row
that comes later still, or after the windows were closed, fails the job, and the run folder
refuses further windowed runs, since its windows are no longer complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ..functions.text import from_one_line, one_line
from ..operators import analytics as an
from ..operators import cdc
from ..operators import decode as dec
from ..operators import messages as ms
from ..operators import report as rp
from ..session import prepare
from ..sources.sinks import exists, file_system
from ..sources.topics import (CHANGE_TOPICS, ENVELOPE, EVENT_TOPICS, INTERACTION_TOPIC,
                              LISTING_TOPIC, MARKET_EVENT_TOPIC, PRICE_CHANGE_TOPIC, spread,
                              stream_envelopes)
from . import runner as rn


class RunFolder:
    """Paths of one streaming job: ``<base>/out/<name>``, ``<base>/checkpoints/<name>`` and the
    shared ``<base>/control`` folder for end-of-input markers.

    ``trigger`` sets how its queries run, in the words of ``DataStreamWriter.trigger``: with
    ``{"processingTime": "10 seconds"}`` a job runs on until its queries are stopped.
    """

    def __init__(self, spark: SparkSession, base: str, trigger: dict | None = None):
        self.spark, self.base, self.trigger = spark, base.rstrip("/"), trigger or rn.CATCH_UP
        self.control = f"{self.base}/control"
        if not exists(spark, self.control):
            spark.createDataFrame([], ENVELOPE).write.mode("ignore").parquet(self.control)

    def run(self, *writers: DataStreamWriter) -> None:
        """Run queries that keep no windows."""
        rn.run_queries(list(writers), self.trigger)

    def run_windowed(self, writers: list[DataStreamWriter], trigger: dict | None = None) -> None:
        """Run windowed queries; once rows came too late, refuse to go on."""
        incomplete = f"{self.base}/incomplete"
        if exists(self.spark, incomplete):
            raise rn.LateRowsError(f"{self.base} has missed late rows; replay its input into a new run folder")
        try:
            rn.run_queries(writers, trigger or self.trigger)
        except rn.LateRowsError:
            self.spark.createDataFrame([], ENVELOPE).write.mode("ignore").parquet(incomplete)
            raise

    def out(self, name: str) -> str:
        return f"{self.base}/out/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/checkpoints/{name}"


def _make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = file_system(spark, path)
    fs.mkdirs(hpath)


def stored(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The rows of ``schema`` that a job stored at ``path``; none when it had nothing to write."""
    empty = spark.createDataFrame([], schema)
    if not exists(spark, path):
        return empty
    return spark.read.schema(schema).parquet(path).select(*empty.columns)


# Windowed analytics ----------------------------------------------------------------------

def _stats(rows: DataFrame, time: Column) -> DataFrame:
    return an.neighborhood_stats(rows, time)


def _counts(rows: DataFrame, time: Column) -> DataFrame:
    return an.interaction_counts(rows, time)


def _hot(rows: DataFrame, time: Column) -> DataFrame:
    return an.hot_properties(an.interaction_counts(rows, time))


def _trends(rows: DataFrame, time: Column) -> DataFrame:
    return an.market_trends(rows, time)


WINDOWED = {
    "neighborhood_stats": (LISTING_TOPIC, _stats),
    "interaction_counts": (INTERACTION_TOPIC, _counts),
    "hot_properties": (INTERACTION_TOPIC, _hot),
    "market_trends": (MARKET_EVENT_TOPIC, _trends),
}
EVENT_TIME = "event_time"


def on_arrival(env: DataFrame, name: str) -> DataFrame:
    """One windowed aggregate of envelopes, windowed on their arrival time."""
    topic, aggregate = WINDOWED[name]
    rows = dec.decode(env.where(F.col("topic") == topic), dec.TOPIC_FIELDS[topic], keep_arrival=True).rows
    return aggregate(rows, F.col(dec.ARRIVAL))


def windowed(spark: SparkSession, source: str | DataFrame, run: RunFolder, name: str,
             delay: str, close: bool = False, clock: str = "arrival") -> str:
    """Run one windowed aggregate into an exactly-once file sink.

    ``clock`` is ``arrival`` (the envelope time) or ``event`` (the time in the message, or the
    arrival time when it has none). Each window and key is emitted once, when the watermark
    passes the window end. ``delay`` is how far the watermark stays behind the newest row: choose
    it longer than rows of one run can be behind those of earlier runs, since a row behind the
    watermark fails the job. ``close`` ends a bounded input: the windows still open are flushed,
    and the run folder takes no more rows.
    """
    prepare(spark)
    topic, aggregate = WINDOWED[name]
    control = rn.control_stream(spark, run.control)
    env = stream_envelopes(spark, source, [topic])
    if clock == "arrival":
        result = on_arrival(rn.with_control(env, control, delay), name)
    elif clock == "event":
        rows = dec.decode(env, dec.TOPIC_FIELDS[topic], keep_arrival=True).rows.withColumn(
            EVENT_TIME, F.coalesce(F.col("timestamp"), F.col(dec.ARRIVAL)))
        marked = rn.with_control(rows, control, delay, time_col=EVENT_TIME)
        # Markers carry no partition; the filter reads it through the event-time column, so
        # it stays above the markers' watermark.
        result = aggregate(marked.where(F.col("partition").isNotNull()), F.col(EVENT_TIME))
    else:
        raise ValueError("clock must be 'arrival' or 'event'")
    run.run_windowed([rn.file_sink(result, run.out(name), run.checkpoint(name))])
    if close:
        rn.close_windows(spark, run.control)
        run.run_windowed([rn.file_sink(result, run.out(name), run.checkpoint(name))], rn.CATCH_UP)
    return run.out(name)


# Stateless event jobs ------------------------------------------------------------------

def price_alerts(spark: SparkSession, source: str | DataFrame, run: RunFolder) -> str:
    """Decode the price-change topic and append graded alerts; no state beyond offsets."""
    prepare(spark)
    env = stream_envelopes(spark, source, [PRICE_CHANGE_TOPIC])
    rows = dec.decode_price_changes(env).rows.drop("partition", "offset")
    alerts = an.price_alerts(an.significant_price_changes(rows))
    run.run(rn.file_sink(alerts, run.out("price_alerts"), run.checkpoint("price_alerts")))
    return run.out("price_alerts")


WINDOW_FOLDER_FORMAT = "yyyyMMdd'T'HHmmss'Z'"


def listing_archive(spark: SparkSession, source: str | DataFrame, run: RunFolder,
                    size: str = "30 seconds") -> str:
    """Archive every raw listing message as a text line, one folder of ``.txt`` files per
    arrival window (``window=<start>``); values are not parsed, so bad messages are kept. Line
    breaks inside a message are escaped, so that each message is one line.

    Each batch writes one file per window. Without the shuffle, every task would add a file to every
    window that it holds messages of, and files rather than messages take most of the time."""
    prepare(spark)
    env = stream_envelopes(spark, source, [LISTING_TOPIC])
    lines = ms.archive_lines(env, size).select(
        F.date_format("window_start", WINDOW_FOLDER_FORMAT).alias("window"), one_line(F.col("line")).alias("value")).repartition("window")
    run.run(rn.file_sink(lines, run.out("listing_archive"), run.checkpoint("listing_archive"), fmt="text",
                         partition_by=["window"]))
    return run.out("listing_archive")


def read_archive(spark: SparkSession, path: str, size_seconds: int = 30) -> DataFrame:
    """Archived lines with their window bounds, read back from the text folders."""
    df = spark.read.option("basePath", path).text(path)
    start = F.to_timestamp(F.col("window").cast("string"), WINDOW_FOLDER_FORMAT)
    return df.select(start.alias("window_start"),
                     (start + F.expr(f"INTERVAL {size_seconds} SECONDS")).alias("window_end"),
                     from_one_line(F.col("value")).alias("line"))


def landing(spark: SparkSession, source: str | DataFrame, run: RunFolder, topic: str) -> tuple[str, str]:
    """Land every message of ``topic`` that is a JSON object (value kept as text) into a
    table and the rest into a rejects table. Writes are keyed by micro-batch, so a replayed
    batch replaces its own rows."""
    prepare(spark)
    env = stream_envelopes(spark, source, [topic])
    name = topic.replace("-", "_")
    kept, rejects = run.out(name), run.out(name + "_rejects")
    writer = rn.idempotent_batch_writer({
        kept: lambda b: ms.split_landing(b)[0],
        rejects: lambda b: ms.split_landing(b)[1],
    })
    run.run(env.writeStream.foreachBatch(writer)
            .option("checkpointLocation", run.checkpoint(name)))
    return kept, rejects


# Change data capture ---------------------------------------------------------------------

EVENT_LOG_COLUMNS = ("table_name STRING, operation STRING, record_id STRING, data STRING, "
                     "timestamp_ms BIGINT, processing_time TIMESTAMP, batch_id BIGINT")


def change_event_log(spark: SparkSession, source: str | DataFrame, run: RunFolder, table: str) -> str:
    """Stream all change topics, from the earliest offset, into the catalog table ``table``.

    Each micro-batch is normalized, exposed as a SQL view and inserted with SQL, stamping the
    processing time. The table is created when absent; its rows are keyed by micro-batch, so a
    replayed batch overwrites its own partition instead of adding rows twice.
    """
    prepare(spark)
    path = run.out("change_event_log")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({EVENT_LOG_COLUMNS}) USING parquet "
              f"PARTITIONED BY (batch_id) LOCATION '{path}'")
    view = f"{table.replace('.', '_')}_batch"

    def insert(batch: DataFrame, batch_id: int) -> None:
        cdc.normalize(batch).drop("_has_ts").createOrReplaceTempView(view)
        batch.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (batch_id = {int(batch_id)}) "
            f"SELECT table_name, operation, record_id, data, timestamp_ms, "
            f"current_timestamp() AS processing_time FROM {view}")

    env = stream_envelopes(spark, source, CHANGE_TOPICS)
    run.run(env.writeStream.foreachBatch(insert)
            .option("checkpointLocation", run.checkpoint("change_event_log")))
    return path


def user_change_log(spark: SparkSession, source: str | DataFrame, run: RunFolder) -> tuple[str, str]:
    """Append every user change to the user log, from the earliest offset, once each;
    unreadable messages go to a quarantine table."""
    prepare(spark)
    env = stream_envelopes(spark, source, CHANGE_TOPICS[:1])
    log, rejects = run.out("user_change_log"), run.out("user_change_rejects")
    writer = rn.idempotent_batch_writer({
        log: lambda b: cdc.user_log(cdc.typed_users(b).rows),
        rejects: lambda b: cdc.typed_users(b).rejects,
    })
    run.run(env.writeStream.foreachBatch(writer)
            .option("checkpointLocation", run.checkpoint("user_change_log")))
    return log, rejects


def typed_changes(spark: SparkSession, source: str | DataFrame, run: RunFolder) -> dict[str, str]:
    """Append order and product changes to a typed table each, from the earliest offset, once each;
    unreadable messages go to a quarantine table with their reason."""
    prepare(spark)
    readers = {"orders": cdc.typed_orders, "products": cdc.typed_products}
    paths = {name: run.out(f"{name}_changes") for name in readers} | {"quarantine": run.out("change_rejects")}
    outputs = {paths[name]: lambda b, read=read: cdc.typed_log(read(b).rows) for name, read in readers.items()}
    outputs[paths["quarantine"]] = lambda b: cdc.typed_orders(b).rejects.unionByName(cdc.typed_products(b).rejects)
    run.run(stream_envelopes(spark, source, CHANGE_TOPICS[1:]).writeStream.foreachBatch(rn.idempotent_batch_writer(outputs))
            .option("checkpointLocation", run.checkpoint("typed_changes")))
    return paths


# Typed landing of all event topics --------------------------------------------------------

def land_typed_events(spark: SparkSession, source: str | DataFrame, run: RunFolder) -> dict[str, str]:
    """Decode the four event topics into typed tables partitioned by event date, and put every
    rejected message (topic, partition, offset, reason) into a quarantine table.

    Each micro-batch is decoded once into a wide typed frame, cached while its five outputs
    are written; every output overwrites only the partitions of its own batch id, so a
    replayed batch replaces its rows instead of adding them twice.
    """
    prepare(spark)
    env = stream_envelopes(spark, source, EVENT_TOPICS)
    paths = {t: run.out("typed_" + t.replace("-", "_")) for t in EVENT_TOPICS}
    quarantine = run.out("quarantine")

    def overwrite_own_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(path))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch, spark.sparkContext.defaultParallelism)
        decoded = dec.judge_wide(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            accepted = decoded.where(F.col("reason").isNull())
            for topic, path in paths.items():
                cols = dec.typed_columns(dec.TOPIC_FIELDS[topic]) + [dec.ARRIVAL, "batch_id"]
                rows = accepted.where(F.col("topic") == topic).select(*cols).withColumn(
                    "event_date", F.to_date(F.coalesce(F.col("timestamp"), F.col(dec.ARRIVAL))))
                overwrite_own_batch(rows, path, ["event_date", "batch_id"])
            rejected = decoded.where(F.col("reason").isNotNull()).select(
                "topic", "partition", "offset", "key", "value", dec.ARRIVAL, "reason", "batch_id")
            overwrite_own_batch(rejected, quarantine, ["batch_id"])
        finally:
            decoded.unpersist()

    run.run(env.writeStream.foreachBatch(write)
            .option("checkpointLocation", run.checkpoint("typed_events")))
    return {**paths, "quarantine": quarantine}


# The analytics application ----------------------------------------------------------------

APP_OUTPUTS = ("listing_feed", "alerts", "hot_properties", "neighborhood_stats", "market_trends")


def analytics_app(spark: SparkSession, source: str | DataFrame, run: RunFolder,
                  delay: str, close: bool = False) -> dict[str, str]:
    """Four topics in, five continuous outputs out, each a query with its own checkpoint.

    All run side by side until stopped, or one stage after the other when only catching up. Stage one decodes every topic once into one typed table (partitioned by topic), with
    undecodable messages kept there as quarantined rows. Stage two runs the five outputs
    concurrently on that table: the listing feed and the statistics share the decoded listings.
    Outputs are the labelled text lines of the console feed. ``delay`` and ``close`` are those of
    ``windowed``.
    """
    prepare(spark)
    decoded_path = run.out("decoded")
    env = stream_envelopes(spark, source, EVENT_TOPICS)
    wide_rows = dec.judge_wide(env)
    decoded = wide_rows.select(*[c for c in wide_rows.columns if c != "topic"], "topic")  # as files are read: partition last
    decoding = rn.file_sink(decoded, decoded_path, run.checkpoint("decoded"), partition_by=["topic"])
    _make_folder(spark, decoded_path)  # a file stream needs its folder before the first row is there
    wide = spark.readStream.schema(decoded.schema).parquet(decoded_path)
    control = rn.control_stream(spark, run.control)

    def valid(df: DataFrame, topic: str) -> DataFrame:
        return df.where((F.col("topic") == topic) & F.col("reason").isNull())

    def windowed_input(topic: str) -> DataFrame:
        return valid(rn.with_control(wide, control, delay, time_col=dec.ARRIVAL), topic)

    arrival = F.col(dec.ARRIVAL)
    outputs = {
        "listing_feed": rp.report_lines(valid(wide, LISTING_TOPIC), rp.NEW_LISTING),
        "alerts": rp.report_lines(
            an.price_alerts(an.significant_price_changes(valid(wide, PRICE_CHANGE_TOPIC))),
            rp.PRICE_ALERT),
        "hot_properties": rp.report_lines(
            an.hot_properties(an.interaction_counts(windowed_input(INTERACTION_TOPIC), arrival)),
            rp.HOT_PROPERTY),
        "neighborhood_stats": rp.report_lines(
            an.neighborhood_stats(windowed_input(LISTING_TOPIC), arrival), rp.NEIGHBORHOOD_STATS),
        "market_trends": rp.report_lines(
            an.market_trends(windowed_input(MARKET_EVENT_TOPIC), arrival), rp.MARKET_TREND),
    }

    def writers(names) -> list:
        return [rn.file_sink(outputs[n], run.out(n), run.checkpoint(n)) for n in names]

    if run.trigger == rn.CATCH_UP:
        run.run(decoding)
        run.run_windowed(writers(outputs))
    else:
        run.run_windowed([decoding, *writers(outputs)])
    if close:
        rn.close_windows(spark, run.control)
        run.run_windowed(writers(["hot_properties", "neighborhood_stats", "market_trends"]), rn.CATCH_UP)
    return {n: run.out(n) for n in outputs}


# Processing-time windows -----------------------------------------------------------------

def processing_time_windows(spark: SparkSession, source: str | DataFrame, run: RunFolder) -> dict[str, str]:
    """Statistics, hot properties and trends on the wall clock of processing, as a live
    deployment runs them: rows are windowed by the time the job handles them.

    Windows on the processing clock close only as real time passes, so each query runs in
    update mode: every micro-batch appends the current value of the windows it touched
    (keyed by batch, so a replayed batch replaces its rows), and the latest update per window
    and key is the result (``latest_updates``). A processing-time watermark bounds the state.
    """
    prepare(spark)

    def on_clock(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("processed_at", F.current_timestamp())
                .withWatermark("processed_at", "1 hour"))

    env = stream_envelopes(spark, source, [LISTING_TOPIC, INTERACTION_TOPIC, MARKET_EVENT_TOPIC])
    clock = F.col("processed_at")
    queries = {
        "neighborhood_stats": an.neighborhood_stats(on_clock(dec.decode_listings(env).rows), clock),
        "interaction_counts": an.interaction_counts(on_clock(dec.decode_interactions(env).rows), clock),
        "market_trends": an.market_trends(on_clock(dec.decode_market_events(env).rows), clock),
    }
    writers = []
    for name, df in queries.items():
        append = rn.idempotent_batch_writer({run.out(name): lambda b: b})
        writers.append(df.writeStream.outputMode("update").foreachBatch(append)
                       .option("checkpointLocation", run.checkpoint(name)))
    run.run(*writers)
    return {n: run.out(n) for n in queries}


def latest_updates(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The last update of every window and key from an update-mode output."""
    df = spark.read.parquet(path)
    rest = [c for c in df.columns if c not in key and c != "batch_id"]
    return (df.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch_id").alias("u"))
            .select(*key, *[F.col("u")[c].alias(c) for c in rest]))


def console_report(spark: SparkSession, output_paths: dict[str, str], run: RunFolder):
    """Print the labelled lines of the application's outputs to the console as they arrive,
    each output folder read as a file stream; returns the started queries."""
    from ..sources.sinks import console_feed
    queries = []
    for name, path in output_paths.items():
        lines = spark.readStream.schema("label string, line string").parquet(path)
        queries.append(console_feed(lines, run.checkpoint("console_" + name)).start())
    return queries
