"""Hospital stays over time: who is in which hospital on a day, and which
stays belong to one episode of care.

Both jobs sweep over arrivals and departures in order of time with running
sums and maxima. Stays are never paired with each other or with days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epispark.functions.text import strip_ws
from epispark.plans.discharges import facility_key


def _stays(clean: DataFrame) -> DataFrame:
    """Stays with both dates in order, as day numbers."""
    return clean.select(
        strip_ws("mrn").alias("mrn"),
        facility_key(F.col("facility_id")).alias("facility"),
        F.unix_date("admit_date").alias("admitted"),
        F.unix_date("discharge_date").alias("left"),
    ).where("left >= admitted")


def facility_daily_census(clean: DataFrame) -> DataFrame:
    """Admissions, discharges and patients at midnight per facility and day,
    from its first admission to its last discharge.

    Arrivals and departures are counted per day before they shuffle. The
    running sum visits only days on which something happens; a day without
    events repeats the figure of the last day that had one, so the quiet days
    are filled in without a join. A facility has at most one row per day of
    the calendar, which bounds the window.
    """
    stays = _stays(clean)
    arrivals = stays.select("facility", F.col("admitted").alias("day"), F.lit(1).alias("came"), F.lit(0).alias("went"))
    departures = stays.select("facility", F.col("left").alias("day"), F.lit(0).alias("came"), F.lit(1).alias("went"))
    days = arrivals.union(departures).groupBy("facility", "day").agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
    order = Window.partitionBy("facility").orderBy("day")
    swept = days.select("*", F.sum(F.col("came") - F.col("went")).over(order).alias("inpatients"), F.lead("day").over(order).alias("next"))
    lasting = swept.withColumn("on", F.explode(F.sequence("day", F.coalesce(F.col("next") - 1, F.col("day")))))
    on_the_day = lambda c: F.when(F.col("on") == F.col("day"), F.col(c)).otherwise(0).cast("long")
    return lasting.select(
        "facility",
        F.date_from_unix_date("on").alias("census_date"),
        on_the_day("came").alias("admissions"),
        on_the_day("went").alias("discharges"),
        "inpatients",
    )


def care_episodes(clean: DataFrame) -> DataFrame:
    """A patient's stays joined into episodes of care: stays that share a
    calendar day, directly or through others, belong together. An admission on
    the day after a discharge begins a new episode.

    Stays are summed up per patient, day of admission and facility first. An
    episode begins where no earlier admission reaches the day, which a running
    maximum of the last days tells.
    """
    days = (
        _stays(clean)
        .where("mrn != ''")
        .groupBy("mrn", "admitted", "facility")
        .agg(F.max("left").alias("left"), F.count("*").alias("stays"), F.sum(F.col("left") - F.col("admitted")).alias("stay_days"))
    )
    by_day = Window.partitionBy("mrn").orderBy("admitted")
    reached = F.max("left").over(by_day.rangeBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("admitted") > reached), F.col("admitted"))
    placed = days.withColumn("begins", begins).withColumn("start", F.max("begins").over(by_day.rangeBetween(Window.unboundedPreceding, 0)))
    episodes = placed.groupBy("mrn", "start").agg(
        F.max("left").alias("end"), F.sum("stays").alias("stays"), F.count_distinct("facility").alias("facilities"), F.sum("stay_days").alias("stay_days")
    )
    return episodes.select(
        "mrn",
        F.date_from_unix_date("start").alias("start_date"),
        F.date_from_unix_date("end").alias("end_date"),
        (F.col("end") - F.col("start")).alias("episode_days"),
        "stays",
        "facilities",
        "stay_days",
    )
