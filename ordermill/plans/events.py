"""Reports on user events: what led to purchases, and when events of a type pile up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import strip_ws
from ordermill.operators.timeline import HOUR, count_before, last_before
from ordermill.session import new_run_dir
from ordermill.sources import read_table


def micros(ts: str) -> Column:
    """Microseconds since 1970."""
    return F.unix_micros(ts).alias("at")


def time_of(at: str | Column) -> Column:
    """The timestamp of ``at``, microseconds since 1970."""
    return F.timestamp_micros(at)


def last_views(events: DataFrame) -> DataFrame:
    """Every distinct purchase with the same user's last earlier view, however long before, if any."""
    known = events.select("event_id", "user_id", "event_type", micros("ts")).dropna()
    purchases = known.filter("event_type = 'purchase'").drop("event_type").distinct()
    views = known.filter("event_type = 'view'").drop("event_type")
    return last_before(purchases, views, ["user_id"], "at", "view") \
        .select(F.col("event_id").alias("purchase_id"), "user_id", time_of("at").alias("purchase_ts"),
                F.col("view.event_id").alias("view_id"), time_of(F.col("view.at")).alias("view_ts"))


def purchase_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users looked at last before each purchase."""
    return last_views(read_table(spark, data_dir, "events"))


def recent_counts(events: DataFrame, span: int = HOUR) -> DataFrame:
    """Every distinct event with the number of events of its type up to ``span`` microseconds before it."""
    known = events.select("event_id", "event_type", micros("ts")).dropna(subset=["event_type", "at"]).distinct()
    return count_before(known, ["event_type"], "at", span, "previous")


def event_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many events of the same type came in the hour before each event."""
    return recent_counts(read_table(spark, data_dir, "events")) \
        .select("event_id", "event_type", time_of("at").alias("ts"), F.col("previous").alias("previous_hour"))


#: Only what the JSON standard allows.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: str) -> Column:
    """Whether ``text`` is one JSON object and nothing else; NULL for NULL.

    Spark's parser stops behind the first value. The text is therefore read as
    the first element of an array whose second one, its own hash, must be found.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')), "array<string>", STRICT_JSON)
    whole = F.coalesce((F.size(elements) == 2) & (F.get(elements, F.lit(1)) == F.md5(text)), F.lit(False))
    return F.when(F.col(text).isNotNull(), whole & F.startswith(strip_ws(text), F.lit("{")))


def typed_properties(events: DataFrame) -> DataFrame:
    """``event_id``, ``props``, ``valid`` and the properties: ``k`` as a number, ``others`` by name.

    ``k`` stays among the others if it is no whole number of 64 bits. Of a name
    that is repeated, the first value counts.
    """
    parsed = events.select("event_id", "props", is_json_object("props").alias("valid")) \
        .withColumn("read", F.when(F.col("valid"), F.col("props"))) \
        .select("event_id", "props", "valid", F.from_json("read", "struct<k bigint>", STRICT_JSON)["k"].alias("k"),
                F.from_json("read", "map<string,string>", STRICT_JSON).alias("every"))
    names = F.map_keys("every")
    first = F.filter(F.map_entries("every"), lambda entry, i: (F.array_position(names, entry["key"]) == i + 1)
                     & ((entry["key"] != "k") | F.col("k").isNull()))
    return parsed.select("event_id", "props", "valid", "k", F.map_from_entries(first).alias("others"))


def event_properties(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Event properties as typed columns; events with malformed text are also stored under ``out_dir`` with that text."""
    out_dir = out_dir or new_run_dir(spark, "event_properties")
    events = typed_properties(read_table(spark, data_dir, "events"))
    events.filter(~F.col("valid")).select("event_id", "props").write.mode("overwrite").parquet(f"{out_dir}/malformed")
    return events.drop("props")
