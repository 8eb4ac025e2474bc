"""Running streaming queries and closing their windows at the end of a bounded replay.

Windowed aggregates run in append mode: a window is emitted once, when the watermark passes
its end. On an unbounded topic the watermark advances with the data. A bounded replay (a
backfill from a landed table) has no later data to push the watermark past the last windows,
so each windowed job also reads a small *control* folder. Writing an end-of-input marker there
(``close_windows``) advances the watermark to the far future on the next run and flushes every
open window; the marker itself never reaches an aggregate.

Closing is the last step of a run: whatever arrives afterwards is late. A query whose watermark
drops rows fails with ``LateRowsError`` instead of leaving them out silently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..sources.topics import ENVELOPE

END_OF_INPUT = "__end_of_input__"
FAR_FUTURE = dt.datetime(9000, 1, 1)


class LateRowsError(RuntimeError):
    """Rows came later than the watermark delay allows, or after the windows were closed."""


def control_stream(spark: SparkSession, control_dir: str) -> DataFrame:
    """Marker rows written by ``close_windows``, as envelopes."""
    return spark.readStream.schema(ENVELOPE).parquet(control_dir)


def with_control(data: DataFrame, control: DataFrame, delay: str,
                 time_col: str = "timestamp") -> DataFrame:
    """Union data rows and end-of-input markers, each with a watermark on the arrival time
    (``time_col`` in the data, ``timestamp`` in the markers).

    The global watermark is the larger of the two (``query_settings``): while no marker
    has arrived it is the data's own watermark; a far-future marker closes every window.
    The optimizer pushes filters below a watermark when they do not read the event-time
    column, which would drop the markers before their watermark sees them, so the marker
    branch re-derives its columns through the event-time column. Data-side filters still
    reach the data scan.
    """
    data = data.withWatermark(time_col, delay)
    marks = control.withWatermark("timestamp", delay)
    ts = F.col("timestamp")
    carried = {"topic", "key", "value", "partition", "offset"}

    def marker_column(name: str, dtype) -> Column:
        if name == time_col:
            return ts.alias(name)
        if name in carried:
            return F.when(ts.isNotNull(), F.col(name)).cast(dtype).alias(name)
        return F.lit(None).cast(dtype).alias(name)

    marks = marks.select(*[marker_column(f.name, f.dataType) for f in data.schema.fields])
    return data.unionByName(marks)


def close_windows(spark: SparkSession, control_dir: str) -> None:
    """Write the end-of-input marker that closes all open windows on the next run."""
    marker = spark.createDataFrame(
        [(END_OF_INPUT, None, None, None, None, FAR_FUTURE.replace(tzinfo=dt.timezone.utc))],
        ENVELOPE)
    marker.write.mode("append").parquet(control_dir)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HEAP_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stateful query: twice the cluster's task slots, so state
    spreads over every executor (thousands on a large cluster) instead of a fixed count."""
    return max(2 * spark.sparkContext.defaultParallelism, 1)


def query_settings(spark: SparkSession) -> dict[str, str]:
    """Settings a new query of this package starts with.

    - the largest input watermark drives the query, so an end-of-input marker can close
      every window (while no marker has arrived the data's watermark is the only one);
    - window state lives in RocksDB unless the session chose a state store other than the
      default heap store, which does not scale to large key spaces;
    - state is split into ``state_partitions`` partitions.
    All three are fixed in the query's checkpoint at its first start.
    """
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    provider = spark.conf.get(provider_key, None)
    return {
        "spark.sql.streaming.multipleWatermarkPolicy": "max",
        provider_key: ROCKSDB_PROVIDER if provider in (None, "", HEAP_PROVIDER) else provider,
        "spark.sql.shuffle.partitions": str(state_partitions(spark)),
    }


def _start(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with ``query_settings``. A query copies the session's settings when it
    starts, so they are set for the start only and the session is left as it was."""
    spark = SparkSession.getActiveSession()
    settings = query_settings(spark)
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def late_rows(query: StreamingQuery) -> int:
    """The most rows that the watermark dropped in one of the query's recent batches."""
    return max((state.numRowsDroppedByWatermark for progress in query.recentProgress
                for state in progress.stateOperators), default=0)


CATCH_UP = {"availableNow": True}


def run_queries(writers: list[DataStreamWriter], trigger: dict = CATCH_UP) -> list[StreamingQuery]:
    """Start several queries together and wait until all have ended: with ``CATCH_UP`` once they have
    processed everything available, with another trigger once they are stopped from outside.

    Raises the failure of any query, and ``LateRowsError`` when a watermark dropped rows; the other
    queries are then stopped. A query remembers only its latest batches, so it is asked every second.
    """
    queries = []
    try:
        for w in writers:
            queries.append(_start(w.trigger(**trigger)))
        late = 0
        while not late and (active := [q for q in queries if q.isActive]):
            active[0].awaitTermination(1)
            late = max(map(late_rows, queries))
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
        late = late or max(map(late_rows, queries), default=0)
    finally:
        for q in queries:
            q.stop()
    if late:
        raise LateRowsError(f"the watermark dropped rows ({late} or more): they came later than the "
                            "delay allows, or after the windows were closed; replay the input into "
                            "a new run folder")
    return queries


def file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
              partition_by: list[str] | None = None, mode: str = "append") -> DataStreamWriter:
    """An exactly-once file sink: the sink's commit log and the checkpoint make a restarted
    query neither lose nor repeat a batch."""
    writer = (df.writeStream.format(fmt).option("path", path)
              .option("checkpointLocation", checkpoint).outputMode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def idempotent_batch_writer(outputs: dict[str, callable], partition_by: list[str] | None = None):
    """A ``foreachBatch`` function that writes several outputs of one micro-batch.

    Each output is written into partitions keyed by the batch id with dynamic partition
    overwrite, so a batch replayed after a failure replaces its own rows instead of adding
    them twice. The batch is computed once and cached while its outputs are written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, make in outputs.items():
                out = make(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(*(partition_by or []), "batch_id").parquet(path))
        finally:
            batch.unpersist()
    return write
