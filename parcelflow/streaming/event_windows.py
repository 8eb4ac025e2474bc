"""Windows on event time that late messages correct, however late they are.

No watermark closes a window. Counts and sums per window and key are stored instead, and every batch adds its
own to them. Results are stored per day: a batch writes new versions of the days that it touches and leaves
the others alone, so its work depends on its own size, not on the age of the topic.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..operators import decode as dec
from ..operators.analytics import event_time, trend_direction
from ..session import prepare
from ..sources.sinks import file_system
from ..sources.topics import INTERACTION_TOPIC, LISTING_TOPIC, MARKET_EVENT_TOPIC, spread, stream_envelopes
from .jobs import RunFolder

STATS, HOT, TREND = "NEIGHBORHOOD_STATS", "HOT_PROPERTY", "MARKET_TREND"


class Report(NamedTuple):
    name: str
    size: str
    key: str
    value: str | None = None
    area: str | None = None


REPORTS = {LISTING_TOPIC: Report(STATS, "5 minutes", "neighborhood_id", "price", "square_feet"),
           INTERACTION_TOPIC: Report(HOT, "10 minutes", "property_id"),
           MARKET_EVENT_TOPIC: Report(TREND, "1 hour", "neighborhood_id", "impact_score")}
WINDOW = ["report", "day", "window_start", "window_end", "key"]
# Exact decimals add up to the same sum in any order; values beyond their range are summed as doubles.
EXACT = "decimal(28,14)"
SUMS = {"count": F.sum, "total": F.sum, "beyond": F.sum, "low": F.min, "high": F.max, "area": F.sum}
STORED = ("report string, day string, window_start timestamp, window_end timestamp, key string, count bigint, "
          "total decimal(38,14), beyond double, low double, high double, area bigint")


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*WINDOW).agg(*[add(name).alias(name) for name, add in SUMS.items()])


def window_sums(decoded: DataFrame) -> DataFrame:
    """Counts, sums and extremes per report, window and key of the valid rows of ``decode.judge_wide``."""
    def rows(topic: str, report: Report) -> DataFrame:
        window = F.window(event_time(decoded), report.size)
        value = F.col(report.value) if report.value else F.lit(None).cast("double")
        area = F.col(report.area) if report.area else F.lit(None)
        return (decoded.where((F.col("topic") == topic) & F.col("reason").isNull())
                .select(F.lit(report.name).alias("report"), window.alias("w"), F.col(report.key).alias("key"), value.alias("low"),
                        area.cast("bigint").alias("area"))
                .select("report", F.col("w.start").cast("date").cast("string").alias("day"), F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "key", F.lit(1).cast("bigint").alias("count"),
                        F.col("low").try_cast(EXACT).alias("total"), "low", F.col("low").alias("high"), "area")
                .withColumn("beyond", F.when(F.col("total").isNull(), F.col("low"))))

    return _added_up(reduce(DataFrame.unionByName, (rows(*r) for r in REPORTS.items())))


def _versions(spark: SparkSession, path: str, before: int | None = None) -> dict[tuple[str, str], str]:
    """The folder with the newest version of each report and day, or the newest one ``before`` a batch."""
    fs, pattern = file_system(spark, f"{path}/report=*/day=*/batch_id=*")
    newest: dict[tuple[str, str], tuple[int, str]] = {}
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath().toString()
        report, day, batch = (part.split("=", 1)[1] for part in folder.rsplit("/", 3)[1:])
        if before is None or int(batch) < before:
            newest[report, day] = max(newest.get((report, day), (-1, "")), (int(batch), folder))
    return {key: folder for key, (_, folder) in newest.items()}


def _read(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STORED)
    found = spark.read.schema(STORED).option("basePath", path).parquet(*folders)
    return found.select(*spark.createDataFrame([], STORED).columns)


def keep_windows(spark: SparkSession, source: str | DataFrame, run: RunFolder) -> tuple[str, str]:
    """Read listings, interactions and market events as a stream and keep the sums of their windows current.

    Returns the folders of the windows (see ``current_windows``) and of the quarantine. A batch that is
    repeated after a failure starts from the versions before it and replaces its own, so nothing counts twice.
    """
    prepare(spark)
    path, quarantine = run.out("event_windows"), run.out("quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        own = F.lit(batch_id).cast("bigint").alias("batch_id")
        decoded = dec.judge_wide(spread(batch, spark.sparkContext.defaultParallelism)).persist()
        sums = window_sums(decoded).persist()
        try:
            touched = {(r["report"], r["day"]) for r in sums.select("report", "day").distinct().collect()}
            earlier = [folder for key, folder in _versions(spark, path, batch_id).items() if key in touched]
            # Both sides come from the session of the batch; sums of other days are not read.
            merged = _added_up(sums.unionByName(_read(sums.sparkSession, path, earlier)))
            rejected = decoded.where("reason is not null").select("topic", "partition", "offset", "key", "value", dec.ARRIVAL, "reason", own)
            for rows, target, folders in ((rejected, quarantine, ["batch_id"]),
                                          (merged.select("*", own).hint("rebalance", "report", "day"), path, ["report", "day", "batch_id"])):
                (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(target))
        finally:
            sums.unpersist()
            decoded.unpersist()

    run.run(stream_envelopes(spark, source, list(REPORTS)).writeStream.foreachBatch(write)
            .option("checkpointLocation", run.checkpoint("event_windows")))
    return path, quarantine


def current_windows(spark: SparkSession, path: str, threshold: int = 5) -> DataFrame:
    """The stored windows of all reports as they stand; of properties only those with more than ``threshold``
    interactions. Columns that a report doesn't have are null."""
    def only(report: str, value: Column) -> Column:
        return F.when(F.col("report") == report, value)

    mean = (F.coalesce(F.col("total").cast("double"), F.lit(0.0)) + F.coalesce("beyond", F.lit(0.0))) / F.col("count")
    return (_read(spark, path, list(_versions(spark, path).values()))
            .where((F.col("report") != HOT) | (F.col("count") > threshold))
            .select("report", "window_start", "window_end", "key", "count",
                    only(STATS, mean).alias("avg_price"), only(STATS, F.col("low")).alias("min_price"),
                    only(STATS, F.col("high")).alias("max_price"), only(STATS, F.col("area") / F.col("count")).alias("avg_square_feet"),
                    only(TREND, mean).alias("avg_impact_score"), only(TREND, trend_direction(mean)).alias("trend_direction")))
