"""Content-moderation operations reporting.

Input ``moderation``: one row per day, moderator and content category with
Date, Moderator_ID, Content_Category, Videos_Reviewed, Avg_Review_Time_Sec,
False_Positives, False_Negatives, Escalations, SLA_Breaches.

Rates are ratios of sums (compliance = 1 - breaches / volume); "mean
compliance" is the unweighted mean of row compliance, kept separate.
Trailing means and runs are windows over the per-day table (bounded by the
calendar), never over raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions import rnd

# reviewer tiers by lower bound of mean compliance, first match wins
TIERS = [("Top Performer", 97), ("Meets Target", 93), ("Needs Coaching", 88)]


def compliance(breaches: Column, volume: Column) -> Column:
    return F.try_divide(100.0 * (volume - breaches), volume.cast("double"))


def status(comp: Column) -> Column:
    """Critical under 90, Warning under 95, else OK."""
    return F.when(comp < 90, "Critical").when(comp < 95, "Warning").otherwise("OK")


def row_status(df: DataFrame) -> DataFrame:
    """Row compliance and status."""
    c = rnd(compliance(F.col("SLA_Breaches"), F.col("Videos_Reviewed")), 2)
    return df.withColumn("SLA_Compliance_Pct", c).withColumn("Status", status(c))


def _summary(df: DataFrame, key: str) -> DataFrame:
    r = row_status(df)
    vol = F.sum("Videos_Reviewed")
    return r.groupBy(key).agg(
        vol.alias("volume"),
        rnd(F.try_divide(F.sum(F.col("Avg_Review_Time_Sec") * F.col("Videos_Reviewed")), vol), 2)
        .alias("avg_review_sec"),
        rnd(F.try_divide((F.sum("False_Positives") + F.sum("False_Negatives")) * 100.0, vol), 2).alias("error_rate_pct"),
        F.sum("Escalations").alias("escalations"),
        rnd(F.avg("SLA_Compliance_Pct"), 2).alias("mean_compliance_pct"),
        F.count_distinct("Date").alias("days"))


def reviewer_summary(df: DataFrame) -> DataFrame:
    """Per moderator: volume, review time, error rate, escalations, mean
    compliance and a performance tier."""
    s = _summary(df, "Moderator_ID")
    tier = F.lit("Below Target")
    for label, lo in reversed(TIERS):
        tier = F.when(F.col("mean_compliance_pct") >= lo, F.lit(label)).otherwise(tier)
    return s.drop("days").withColumn("tier", tier)


def category_summary(df: DataFrame) -> DataFrame:
    """The same per content category, plus mean daily volume."""
    s = _summary(df, "Content_Category")
    return s.withColumn("avg_daily_volume", rnd(F.col("volume") / F.col("days"), 2)).drop("days")


def sunday_week(d: Column) -> Column:
    """Sunday-start week of the year: floor((day of year + weekday of 1 Jan
    - 2) / 7) + 1, with Sunday as weekday 1."""
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    return (F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7) + 1).cast("int")


def daily_mis(df: DataFrame) -> DataFrame:
    """Per day: weekday, Sunday-start week number, volume, breaches,
    compliance, escalations, errors and status."""
    g = df.groupBy("Date").agg(
        F.sum("Videos_Reviewed").alias("volume"), F.sum("SLA_Breaches").alias("breaches"),
        F.sum("Escalations").alias("escalations"),
        (F.sum("False_Positives") + F.sum("False_Negatives")).alias("errors"))
    c = rnd(compliance(F.col("breaches"), F.col("volume")), 2)
    return g.select("Date", F.date_format("Date", "EEEE").alias("weekday"), sunday_week(F.col("Date")).alias("week_no"),
                    "volume", "breaches", c.alias("compliance_pct"), "escalations", "errors",
                    status(c).alias("status"))


def condition_comparison(df: DataFrame, incident_start: dt.date, incident_end: dt.date) -> DataFrame:
    """Mean daily volume and compliance on normal days, on Mondays and
    inside the incident window."""
    d = daily_mis(df)
    inside = F.col("Date").between(F.lit(incident_start), F.lit(incident_end))
    cond = F.when(inside, "incident").when(F.col("weekday") == "Monday", "monday").otherwise("normal")
    return d.groupBy(cond.alias("condition")).agg(
        F.count(F.lit(1)).alias("days"), rnd(F.avg("volume"), 2).alias("avg_daily_volume"),
        rnd(compliance(F.sum("breaches"), F.sum("volume")), 2).alias("compliance_pct"))


def surge_alerts(df: DataFrame, surge: float = 1.10, days: int = 7) -> DataFrame:
    """Days whose volume exceeds ``surge`` times the mean of the previous
    ``days`` calendar days, and days that end a run of two Warning days."""
    d = daily_mis(df)
    w = Window.orderBy(F.unix_date("Date")).rangeBetween(-days, -1)
    prev = Window.orderBy("Date")
    out = (d.withColumn("trailing_avg", F.avg("volume").over(w))
           .withColumn("surge", F.coalesce(F.col("volume") > surge * F.col("trailing_avg"), F.lit(False)))
           .withColumn("prev_status", F.lag("status").over(prev))
           .withColumn("prev_date", F.lag("Date").over(prev)))
    warn_run = ((F.col("status") == "Warning") & (F.col("prev_status") == "Warning")
                & (F.datediff("Date", "prev_date") == 1))
    return out.select("Date", "volume", rnd("trailing_avg", 2).alias("trailing_avg"), "surge", "status",
                      F.coalesce(warn_run, F.lit(False)).alias("second_warning_day")) \
        .filter(F.col("surge") | F.col("second_warning_day"))


def weekly_rollup(df: DataFrame) -> DataFrame:
    """Per Sunday-start week: total volume, days, and the unweighted mean of
    the daily compliance figures beside the pooled compliance."""
    d = daily_mis(df)
    return d.groupBy(F.year("Date").alias("year"), "week_no").agg(
        F.min("Date").alias("first_day"), F.count(F.lit(1)).alias("days"), F.sum("volume").alias("volume"),
        rnd(F.avg("compliance_pct"), 2).alias("mean_daily_compliance_pct"),
        rnd(compliance(F.sum("breaches"), F.sum("volume")), 2).alias("pooled_compliance_pct"))


def moderation_kpis(df: DataFrame) -> DataFrame:
    """Six headline figures in one row: volume, pooled compliance, error
    rate, escalations, moderators and mean review seconds (weighted by
    volume)."""
    vol = F.sum("Videos_Reviewed")
    return df.agg(
        vol.alias("volume"),
        rnd(compliance(F.sum("SLA_Breaches"), vol), 2).alias("compliance_pct"),
        rnd(F.try_divide((F.sum("False_Positives") + F.sum("False_Negatives")) * 100.0, vol), 2).alias("error_rate_pct"),
        F.sum("Escalations").alias("escalations"), F.count_distinct("Moderator_ID").alias("moderators"),
        rnd(F.try_divide(F.sum(F.col("Avg_Review_Time_Sec") * F.col("Videos_Reviewed")), vol), 2)
        .alias("avg_review_sec"))
