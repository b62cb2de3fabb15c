"""Visits and the purchases behind clicks, kept up to date as events arrive.

An event can arrive late, by up to ``lateness`` against the newest one so far.
What lies further back can no longer change: it is settled, written once and
never read again. Only the stretch of time that became settled with a
micro-batch is worked on, so a month of waiting events is not gone through for
every batch, and a user with very many of them is spread over several tasks.

A job's folder holds ``arrived`` (all events, by micro-batch and day),
``progress`` (up to when time is settled), ``results`` and, for visits, ``open``
(the earlier events of those that may still go on). Each micro-batch writes its
own folder of each, and replaces it if it is run again after a stop: nothing is
lost or counted twice.

Results that may still change are worked out for the caller of a run, but only
written if the caller says that the source is ``complete``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators.timeline import DAY, HOUR, MINUTE, last_before, visit_starts
from ordermill.plans.events import micros, time_of
from ordermill.sources import RAW_SCHEMAS

LATENESS = 31 * DAY
VISIT_GAP = 30 * MINUTE
#: A purchase belongs to a click up to this long before it.
PURCHASE_WITHIN = 24 * HOUR

EVENTS = "event_id bigint, user_id bigint, event_type string, at bigint"
#: All times lie between these two, in microseconds since 1970.
FIRST, LAST = -(1 << 62), 1 << 62
#: Stands for a micro-batch in the folder of results that waited for late events when no more could come.
CLOSING = -1


@dataclass(frozen=True)
class EventFolder:
    """The tables of one job."""

    spark: SparkSession
    path: str

    def write(self, rows: DataFrame, table: str, batch_id: int, *by: str) -> None:
        rows.write.mode("overwrite").partitionBy(*by).parquet(f"{self.path}/{table}/_batch={batch_id}")

    def read(self, table: str, schema: str, batch_id: int | None = None) -> DataFrame:
        part = "" if batch_id is None else f"/_batch={batch_id}"
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}{part}") \
            .select(*T.StructType.fromDDL(schema).names)

    def arrived(self, start: int, end: int) -> DataFrame:
        """Events from ``start`` up to but not including ``end``, of all micro-batches."""
        return self.read("arrived", f"{EVENTS}, day bigint") \
            .filter(F.col("day").between(start // DAY, end // DAY) & (F.col("at") >= start) & (F.col("at") < end)).drop("day")


class EventJob(ABC):
    """Rows that a job makes of the events of a stretch of time, once all of them are there."""

    schema: str

    @abstractmethod
    def results(self, folder: EventFolder, by: int | None, start: int, end: int) -> DataFrame:
        """What is settled if all events before ``end`` are known, and was not if all before ``start`` were.

        ``by`` is the micro-batch that settled the time before ``start``.
        """

    def settle(self, folder: EventFolder, batch_id: int, by: int | None, start: int, end: int) -> None:
        folder.write(self.results(folder, by, start, end), "results", batch_id)


class Visits(EventJob):
    """Runs of a user's events with at most ``VISIT_GAP`` between neighbours."""

    schema = "user_id bigint, session_start timestamp, session_end timestamp, events bigint"

    def _events(self, folder: EventFolder, by: int | None, start: int, end: int) -> DataFrame:
        events = folder.arrived(start, end)
        return events if by is None else events.unionByName(folder.read("open", EVENTS, by))

    def results(self, folder: EventFolder, by: int | None, start: int, end: int) -> DataFrame:
        return visit_starts(self._events(folder, by, start, end), ["user_id"], "at", VISIT_GAP, "start") \
            .groupBy("user_id", "start").agg(F.max("at").alias("end"), F.count_distinct("event_id").alias("events")) \
            .filter(F.col("end") < end - VISIT_GAP) \
            .select("user_id", time_of("start").alias("session_start"), time_of("end").alias("session_end"), "events")

    def settle(self, folder: EventFolder, batch_id: int, by: int | None, start: int, end: int) -> None:
        super().settle(folder, batch_id, by, start, end)
        # A visit that may go on is its user's last, so its events are all that came after the user's settled visits.
        done = folder.read("results", self.schema, batch_id).groupBy("user_id").agg(F.max(F.unix_micros("session_end")).alias("done"))
        waiting = self._events(folder, by, start, end).join(done, "user_id", "left").filter("done is null or at > done")
        folder.write(waiting.drop("done"), "open", batch_id)


class ClickPurchases(EventJob):
    """Every click with its user's next purchase, if that came within ``PURCHASE_WITHIN``."""

    schema = "click_id bigint, user_id bigint, click_ts timestamp, purchase_id bigint, purchase_ts timestamp"

    def results(self, folder: EventFolder, by: int | None, start: int, end: int) -> DataFrame:
        start = start if by is None else start - PURCHASE_WITHIN
        # On a timeline that runs backwards, the next purchase is the last one before. Its smallest id comes last as well.
        events = folder.arrived(start, end).select("user_id", "event_type", (-F.col("at")).alias("at"), "event_id")
        clicks = events.filter((F.col("event_type") == "click") & (F.col("at") > PURCHASE_WITHIN - end)).drop("event_type").distinct()
        purchases = events.filter("event_type = 'purchase'").select("user_id", "at", F.bitwise_not("event_id").alias("not_id"))
        soon = F.col("at") - F.col("next.at") <= PURCHASE_WITHIN
        return last_before(clicks, purchases, ["user_id"], "at", "next") \
            .select(F.col("event_id").alias("click_id"), "user_id", time_of(-F.col("at")).alias("click_ts"),
                    F.when(soon, F.bitwise_not(F.col("next.not_id"))).alias("purchase_id"),
                    F.when(soon, time_of(-F.col("next.at"))).alias("purchase_ts"))


PROGRESS = "until bigint, by int"


def run_event_job(spark: SparkSession, job: EventJob, source: str, out_dir: str, complete: bool = False,
                  lateness: int = LATENESS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the events that have arrived at ``source`` and return all results so far.

    Running again with the same ``out_dir`` resumes. Events without a user or a
    time are ignored, as are those that come later than ``lateness``
    (microseconds). ``complete`` says that no more events will come, and also
    writes the results that wait for late ones.
    """
    folder = EventFolder(spark, out_dir)

    def take(batch: DataFrame, batch_id: int) -> None:
        events = batch.select("event_id", "user_id", "event_type", micros("ts")).dropna(subset=["user_id", "at"])
        folder.write(events.withColumn("day", F.floor(F.col("at") / DAY)), "arrived", batch_id, "day")
        start, by = folder.read("progress", PROGRESS, batch_id - 1).first() if batch_id else (FIRST, None)
        newest = folder.read("arrived", EVENTS, batch_id).agg(F.max("at")).first()[0]
        end = start if newest is None else max(start, newest - lateness)
        if end > start:
            job.settle(folder, batch_id, by, start, end)
            by = batch_id
        folder.write(spark.createDataFrame([(end, by)], PROGRESS).coalesce(1), "progress", batch_id)

    reader = spark.readStream.schema(RAW_SCHEMAS["events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader.parquet(source).writeStream.option("checkpointLocation", f"{out_dir}/checkpoint") \
        .foreachBatch(take).trigger(availableNow=True).start().awaitTermination()

    last = folder.read("progress", f"{PROGRESS}, _batch int").orderBy(F.desc("_batch")).first()
    waiting = job.results(folder, last.by, last.until, LAST)
    if complete:
        folder.write(waiting, "results", CLOSING)
        return folder.read("results", job.schema)
    if last.by is None:
        return waiting
    return folder.read("results", f"{job.schema}, _batch int").filter(F.col("_batch") != CLOSING).drop("_batch") \
        .unionByName(waiting)
