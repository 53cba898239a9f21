"""Incident detection: deviation flags per interval, then start/end/warning events.

Both steps are window functions partitioned by building and ordered by time,
so one shuffle on id_house and one sort serve the trailing sums, the lag and
the event rules.  The building series has at most one row per building and
interval, so a partition's size is bounded by the history length, not by how
many meters a building has.

Frames count rows, not time: a gap in the readings stretches a "1-hour" frame
over more wall-clock time, and the first rows of a building use shorter
frames.  The order of operations matters: the previous 5-minute flag is taken
over *retained* rows only, however far back that row lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquaflow import params
from aquaflow.functions.exact import as_double, exact, exact_lit, share_exceeds
from aquaflow.functions.texts import percent_4
from aquaflow.functions.timefn import epoch_micros

FLAG_COLUMNS = ["id_house", "time_5min", "water_consumption", "water_hot",
                "diffr_prcnt_5min", "fl_incident_5min", "cnt_incident_5min_1h",
                "water_col_1h", "water_hot_1h", "diffr_water_1h", "diffr_prcnt_1h",
                "fl_incident_1h", "prev_fl_incident_1h"]

EVENT_COLUMNS = ["id_house", "time_5min", "diffr_prcnt_1h", "type_incdnt", "comment_incdnt"]


def _by_house():
    return Window.partitionBy("id_house").orderBy("time_5min")


def flag_expressions(frame_rows: int = params.ROWS_PER_HOUR,
                     min_cold_5min: float = params.MIN_COLD_5MIN,
                     min_cold_1h: float = params.MIN_COLD_1H,
                     limit: float = params.DEVIATION_LIMIT):
    """Column expressions of the flag table as stages: each stage reads only
    columns of earlier stages, so one stage is one projection (and at most
    one window operator).

    Flags are decided on exact integer sums (see ``functions.exact``); the
    reported sums and ratios are the same values as doubles.
    """
    w = _by_house()
    trailing = w.rowsBetween(-(frame_rows - 1), Window.currentRow)
    cold, hot = exact("water_consumption"), exact("water_hot")
    c1h, h1h = F.col("_c1h"), F.col("_h1h")
    d5, d1h = F.abs(cold - hot), F.abs(c1h - h1h)
    return [
        [("diffr_prcnt_5min", F.when(cold > exact_lit(min_cold_5min),
                                     as_double(d5) / F.col("water_consumption")).otherwise(F.lit(0.0))),
         ("fl_incident_5min", F.when((cold > exact_lit(min_cold_5min)) & share_exceeds(d5, cold, limit), 1)
          .otherwise(0))],
        [("_c1h", F.sum(cold).over(trailing)),
         ("_h1h", F.sum(hot).over(trailing)),
         ("cnt_incident_5min_1h", F.sum(F.col("fl_incident_5min").cast("bigint")).over(trailing))],
        [("water_col_1h", as_double(c1h)),
         ("water_hot_1h", as_double(h1h)),
         ("diffr_water_1h", as_double(d1h)),
         ("fl_incident_1h", F.when((c1h > exact_lit(min_cold_1h)) & share_exceeds(d1h, c1h, limit), 1)
          .otherwise(0))],
        [("diffr_prcnt_1h", F.when(c1h > exact_lit(min_cold_1h), F.col("diffr_water_1h") / F.col("water_col_1h"))
          .otherwise(F.lit(0.0))),
         ("prev_fl_incident_1h", F.lag("fl_incident_1h").over(w))],
    ]


def all_flags(series: DataFrame, **kwargs) -> DataFrame:
    """Every series row with its 5-minute and trailing 1-hour flags."""
    df = series.select("id_house", "time_5min", "water_consumption", "water_hot")
    for stage in flag_expressions(**kwargs):
        df = df.select("*", *[expr.alias(name) for name, expr in stage])
    return df.select(*FLAG_COLUMNS)


def retained(flags: DataFrame) -> DataFrame:
    """Rows that matter for events: a flag is up, or the hourly flag just fell."""
    f5, f1, p1 = F.col("fl_incident_5min"), F.col("fl_incident_1h"), F.col("prev_fl_incident_1h")
    return flags.filter((f5 == 1) | (f1 == 1) | ((f1 == 0) & (p1 == 1)))


def incident_flags(series: DataFrame, **kwargs) -> DataFrame:
    """Flagged-row table: the retained rows of :func:`all_flags`."""
    return retained(all_flags(series, **kwargs))


def event_type() -> "F.Column":
    """Event rule over a retained row; the first rule that holds wins."""
    f5, f1 = F.col("fl_incident_5min"), F.col("fl_incident_1h")
    p1, p5 = F.col("prev_fl_incident_1h"), F.col("prev_fl_incident_5min")
    return (F.when((f1 == 1) & (F.coalesce(p1, F.lit(0)) == 0), F.lit(params.EVENT_INCIDENT))
            .when((f1 == 0) & (p1 == 1), F.lit(params.EVENT_RESOLVED))
            .when((f5 == 1) & (p5 == 0), F.lit(params.EVENT_WARNING)))


def event_comment(type_col: str = "type_incdnt", ratio_col: str = "diffr_prcnt_1h"):
    """Comment text of an event."""
    t = F.col(type_col)
    return (F.when(t == params.EVENT_INCIDENT,
                   F.concat(F.lit(params.COMMENT_INCIDENT_PREFIX), percent_4(ratio_col)))
            .when(t == params.EVENT_RESOLVED, F.lit(params.COMMENT_RESOLVED))
            .when(t == params.EVENT_WARNING, F.lit(params.COMMENT_WARNING)))


def incident_events(flags: DataFrame) -> DataFrame:
    """Retained flag rows → incident start (1), end (2) and warning (3) events.

    Types 1 and 2 alternate per building, starting with 1.
    """
    return (flags
            .withColumn("prev_fl_incident_5min", F.lag("fl_incident_5min").over(_by_house()))
            .withColumn("type_incdnt", event_type())
            .filter(F.col("type_incdnt").isNotNull())
            .withColumn("comment_incdnt", event_comment())
            .select(*EVENT_COLUMNS))


def incident_revisions(known: DataFrame, final: DataFrame) -> DataFrame:
    """Events as they were known at some time against those that hold once late
    and corrected readings are in: 'confirmed', 'retyped', 'retracted' (a
    false alarm) or 'added' (missed until then)."""
    key = ["id_house", "time_5min"]
    before, after = F.col("type_known"), F.col("type_final")
    revision = (F.when(after.isNull(), "retracted").when(before.isNull(), "added")
                .when(before == after, "confirmed").otherwise("retyped"))
    return (known.select(*key, F.col("type_incdnt").alias("type_known"))
            .join(final.select(*key, F.col("type_incdnt").alias("type_final")), key, "full_outer")
            .select(*key, "type_known", "type_final", revision.alias("revision")))


def incident_response(events: DataFrame, taken_up: DataFrame) -> DataFrame:
    """Every incident with the command that first took it up.

    ``taken_up`` has the commands that set a working status (``id_house``,
    ``command_id``, ``status_incident``, ``received_at``).  A command answers the
    building's latest incident that began no later than it arrived; of several
    the earliest counts, by arrival and then by id.
    """
    w = _by_house()
    later = w.rowsBetween(1, Window.unboundedFollowing)
    ended = F.min(F.when(F.col("type_incdnt") == params.EVENT_RESOLVED, F.col("time_5min"))).over(later)
    starts = (events.withColumn("end_time", ended).filter(F.col("type_incdnt") == params.EVENT_INCIDENT)
              .select("id_house", F.col("time_5min").alias("start_time"), "end_time"))
    # Starts and commands in one order of time; at the same time the start comes first.
    both = starts.select("id_house", "start_time", F.col("start_time").alias("at"), F.lit(None).cast("long").alias("command_id"),
                         F.lit(None).cast("string").alias("status_incident")).unionByName(
        taken_up.select("id_house", F.lit(None).cast("timestamp_ntz").alias("start_time"), F.col("received_at").alias("at"),
                        "command_id", "status_incident"))
    so_far = Window.partitionBy("id_house").orderBy("at", F.col("start_time").asc_nulls_last(), "command_id")
    answer = F.min(F.struct(F.col("at").alias("response_time"), "command_id", "status_incident")).alias("a")
    answers = (both.withColumn("start_time", F.last("start_time", ignorenulls=True).over(so_far))
               .filter(F.col("command_id").isNotNull() & F.col("start_time").isNotNull()).groupBy("id_house", "start_time").agg(answer))
    minutes = (epoch_micros("a.response_time") - epoch_micros("start_time")) / 60e6
    return starts.join(answers, ["id_house", "start_time"], "left").select(
        "id_house", "start_time", "end_time", "a.command_id", "a.status_incident", "a.response_time", minutes.alias("minutes"))
