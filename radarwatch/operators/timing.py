"""Questions about intervals and moments in time: double bookings and how long changes wait for a load.

Both would be range joins if stated plainly. Here running totals over time answer the first, and loads
are spread over the days between them for the second, so that no task compares all with all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radarwatch.operators.reports import hours_between
from radarwatch.operators.runs import completed_runs

START, END = "cmd_ssar_start_datetime", "cmd_ssar_end_datetime"


def hour_of(time: Column) -> Column:
    """The hour that a zone-free time lies in, counted from 1970."""
    return F.date_diff(F.to_date(time), F.lit("1970-01-01").cast("date")) * 24 + F.hour(time)


def command_conflicts(obs: DataFrame) -> DataFrame:
    """Observations commanded to start while an earlier one still runs.

    Earlier means an earlier start, or the same start and a smaller id. An observation conflicts with
    those before it that haven't ended yet: all that started minus all that ended. Both numbers, and the
    latest end so far, are running totals over time. They are taken over hours first and then inside each
    hour, so no task sees all observations, however long one lasts. Rows without a start or with an end
    that isn't later are left out.

    Gives id, refobs_id, both times, `conflicts`, and the latest end among them with its smallest id
    (`busy_until`, `blocked_by`).
    """
    valid = obs.where(F.col(END) > F.col(START)).select("id", "refobs_id", START, END)
    row = F.struct(*valid.columns)
    # At equal times ends come first: an observation may start when another one ends.
    events = valid.select(F.inline(F.array(F.struct(F.col(END).alias("time"), F.lit(0).alias("starts"), row.alias("o")),
                                           F.struct(F.col(START).alias("time"), F.lit(1).alias("starts"), row.alias("o")))))
    events = events.withColumn("hour", hour_of(F.col("time")))
    latest = F.max(F.when(F.col("starts") == 1, F.struct(F.col(f"o.{END}").alias("until"), (-F.col("o.id")).alias("minus_id"))))
    running = F.sum(F.col("starts") * 2 - 1)

    upto = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("hour").agg(running.alias("open"), latest.alias("latest")).select(
        "hour", F.coalesce(F.sum("open").over(upto), F.lit(0)).alias("open_before"), F.max("latest").over(upto).alias("latest_before"))
    inside = Window.partitionBy("hour").orderBy("time", "starts", "o.id").rowsBetween(Window.unboundedPreceding, -1)
    counted = events.select("*", F.coalesce(running.over(inside), F.lit(0)).alias("open_inside"), latest.over(inside).alias("latest_inside"))
    found = counted.where("starts = 1").join(hours, "hour").select(
        "o.*", (F.col("open_before") + F.col("open_inside")).alias("conflicts"), F.greatest("latest_before", "latest_inside").alias("latest"))
    return found.where("conflicts > 0").select("id", "refobs_id", START, END, "conflicts", F.col("latest.until").alias("busy_until"),
                                               (-F.col("latest.minus_id")).alias("blocked_by"))


def load_delays(obs: DataFrame, scenes: DataFrame, runs: DataFrame) -> DataFrame:
    """For every source row the completed load that first contained it, and how long it waited.

    A load contains what changed before it started. The run log says which load it is for each stretch
    between two starts: the smallest id among all later loads. These stretches are listed per day, so
    changes find theirs by day. Changes after the last load started have none yet.

    Gives source, row_id, changed_at, run_id, loaded_at and wait_hours.
    """
    change = lambda rows, source, time: rows.select(F.lit(source).alias("source"), F.col("id").alias("row_id"), F.col(time).alias("changed_at"))
    changes = change(obs, "cop_observation", "modified_date").union(change(scenes, "scene", "parsed_at"))
    loads = completed_runs(runs).where("start_time is not null").groupBy("start_time").agg(F.min(F.struct("id", "end_time")).alias("load"))
    later = Window.orderBy("start_time").rowsBetween(0, Window.unboundedFollowing)
    stretches = loads.select(F.lag("start_time").over(Window.orderBy("start_time")).alias("since"), F.col("start_time").alias("before"),
                             F.min("load").over(later).alias("load"))
    # All changes before the first load's day wait for the first load, so they count as changes of that day.
    first_day = loads.agg(F.to_date(F.min("start_time"))).first()[0]
    days = F.sequence(F.to_date(F.coalesce("since", "before")), F.to_date("before"))
    stretches = stretches.withColumn("day", F.explode(days))
    changes = changes.withColumn("day", F.greatest(F.to_date("changed_at"), F.lit(first_day)))
    fits = (changes["day"] == stretches["day"]) & (F.col("changed_at") < F.col("before")) & (F.col("since").isNull() | (F.col("changed_at") >= F.col("since")))
    return changes.join(stretches, fits, "left").select(
        "source", "row_id", "changed_at", F.col("load.id").alias("run_id"), F.col("load.end_time").alias("loaded_at"),
        hours_between(F.col("changed_at"), F.col("load.end_time")).alias("wait_hours"))
