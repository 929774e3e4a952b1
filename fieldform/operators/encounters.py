"""Interviews and businesses that meet in time or space, and what happened in the app just before an interview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldform.operators.fieldwork import EARTH_RADIUS_KM, great_circle_km, latest_places
from fieldform.operators.pairing import pairs_by_key
from fieldform.operators.respondents import latest_uploads
from fieldform.sources.tables import save_shared

HOUR = 3_600_000_000  # microseconds
LONGEST_INTERVIEW = 24 * HOUR
NEARBY_METRES = 200.0


def micros(column: str) -> Column:
    return F.unix_micros(F.col(column).cast("timestamp"))


def utc_micros(rows: DataFrame, column: str) -> Column:
    """Microseconds since 1970 of a time; one stored without a zone is UTC, whatever the session's zone."""
    if isinstance(rows.schema[column].dataType, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)")
    return micros(column)


def _pair_ids() -> list[Column]:
    a, b = F.col("a.cce_id"), F.col("b.cce_id")
    return [F.least(a, b).alias("cce_id_a"), F.greatest(a, b).alias("cce_id_b")]


# ---- overlapping in time ------------------------------------------------------------------------

def simultaneous_interviews(submissions: DataFrame) -> DataFrame:
    """Pairs of interviews that different enumerators held at the same time in one district.

    An interview stands in every hour that it touches, at most 25, and meets others of its district there. The
    pair counts in the hour in which the later interview begins, so it is found once. Interviews of more than
    24 hours are clock errors and left out.
    """
    held = latest_uploads(submissions).where("adm_2_id IS NOT NULL AND submitted_by_id IS NOT NULL").select(
        "cce_id", "adm_2_id", "submitted_by_id", micros("start_time").alias("start"), micros("end_time").alias("end"))
    hour = lambda c: F.floor(c / HOUR)
    rows = held.where((F.col("end") > F.col("start")) & (F.col("end") - F.col("start") <= LONGEST_INTERVIEW)).withColumn(
        "hour", F.explode(F.sequence(hour(F.col("start")), hour(F.col("end") - 1))))
    pairs = pairs_by_key(rows, ["adm_2_id", "hour"], "cce_id")
    begin, end = F.greatest("a.start", "b.start"), F.least("a.end", "b.end")
    met = pairs.where((F.col("a.submitted_by_id") != F.col("b.submitted_by_id")) & (begin < end) & (F.col("hour") == hour(begin)))
    return met.select(*_pair_ids(), "adm_2_id", ((end - begin) / 1e6).alias("overlap_seconds"))


# ---- near in space ------------------------------------------------------------------------------

def nearby_businesses(submissions: DataFrame, metres: float = NEARBY_METRES) -> DataFrame:
    """Pairs of responses whose places are at most ``metres`` apart, anywhere on the globe.

    Places become points in space, in a grid of cubes four times as wide as half the distance; so the date line and
    the poles are places like any other. A point stands in every cube within half the distance, one to eight.
    The middle between two near points is in a cube that both stand in, and the pair counts there alone.
    """
    places = latest_places(submissions, ["cce_id"])
    lat, lon, radius = F.radians("latitude"), F.radians("longitude"), EARTH_RADIUS_KM * 1000
    points = places.withColumns({"x": radius * F.cos(lat) * F.cos(lon), "y": radius * F.cos(lat) * F.sin(lon), "z": radius * F.sin(lat)})
    reach, width = metres / 2 + 0.01, 2 * metres  # a centimetre for rounding
    cube = lambda c: F.floor(c / width)
    for axis in ("x", "y", "z"):
        points = points.withColumn(f"cube_{axis}", F.explode(F.sequence(cube(F.col(axis) - reach), cube(F.col(axis) + reach))))
    pairs = pairs_by_key(points, ["cube_x", "cube_y", "cube_z"], "cce_id")
    for axis in ("x", "y", "z"):
        pairs = pairs.where(F.col(f"cube_{axis}") == cube((F.col(f"a.{axis}") + F.col(f"b.{axis}")) / 2))
    distance = 1000 * great_circle_km(*[F.col(f"{side}.{name}") for side in "ab" for name in ("latitude", "longitude")])
    return pairs.select(*_pair_ids(), distance.alias("distance_m")).where(F.col("distance_m") <= metres)


# ---- the last event before ----------------------------------------------------------------------

def last_before(rows: DataFrame, events: DataFrame, key: str, time: str, event_order: Sequence[str]) -> DataFrame:
    """``rows`` with ``last``: their key's event with the latest ``time`` before theirs, as a struct, else null.

    Both tables have ``key`` and ``time``; events of equal time are ranked by ``event_order``, nulls first. An event
    at exactly a row's time is too late, and rows or events without a key or time match nothing.

    Rows and events are sorted together by range, so a key of any size spreads over many tasks. Each range hands
    only its last event on to the next ones.
    """
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    event, row = F.struct(*events.columns), F.struct(*rows.columns)
    nothing = lambda df, struct: F.lit(None).cast(df.select(struct.alias("s")).schema["s"].dataType)
    both = rows.where(known).select(F.col(key).alias("_key"), F.col(time).alias("_time"), row.alias("_row"), nothing(events, event).alias("_event"))
    both = both.unionByName(events.where(known).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), nothing(rows, row).alias("_row"), event.alias("_event")))
    # at equal times rows come before events, as they have none
    order = ["_key", "_time", F.col("_event").isNotNull(), *[F.asc_nulls_first(f"_event.{c}") for c in event_order]]
    ranged = save_shared(both.repartitionByRange(n, "_key", "_time").withColumn("_range", F.spark_partition_id()), "events-and-rows")
    inside = Window.partitionBy("_range").orderBy(*order)
    latest = F.struct("_time", *[F.col(f"_event.{c}").alias(f"_{i}") for i, c in enumerate(event_order)])
    ends = ranged.where("_event IS NOT NULL").groupBy("_range").agg(F.max_by("_event", F.struct("_key", latest)).alias("_end"))
    ranges = spark.range(n).select(F.col("id").cast("int").alias("_range")).join(ends, "_range", "left")  # one row per range
    handed = ranges.select("_range", F.last("_end", ignorenulls=True).over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_handed"))
    seen = ranged.withColumn("_seen", F.last("_event", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    found = F.coalesce("_seen", "_handed")
    matched = seen.where("_row IS NOT NULL").join(F.broadcast(handed), "_range").select(
        "_row.*", F.when(found[key] == F.col("_key"), found).alias("last"))
    return matched.unionByName(rows.where(~known).withColumn("last", nothing(events, event)))


def last_app_events(uploads: DataFrame, events: DataFrame) -> DataFrame:
    """The app event that came last before each upload's interview.

    ``uploads`` has ``cce_id``, ``app_user`` and ``start_time``, ``events`` has ``user_id``, ``ts``, ``event_id`` and
    ``event_type``. Uploads without a user or start are left out; repeated events change nothing.
    """
    timed = uploads.where("app_user IS NOT NULL AND start_time IS NOT NULL").select(
        "cce_id", F.col("app_user").cast("long").alias("user"), micros("start_time").alias("at"))
    known = events.select(F.col("user_id").cast("long").alias("user"), utc_micros(events, "ts").alias("at"), "event_id", "event_type")
    found = last_before(timed, known, "user", "at", ["event_id", "event_type"])
    return found.select("cce_id", F.col("last.event_id").alias("event_id"), F.col("last.event_type").alias("event_type"),
                        F.timestamp_micros("last.at").alias("event_ts"), ((F.col("at") - F.col("last.at")) / 1e6).alias("seconds_before"))
