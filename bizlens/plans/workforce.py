"""Workforce analytics over an employee master.

Input columns: employee_id, gender, state, department, job_title,
education_level, salary int, performance_rating, overtime ('Yes'/'No'),
hiredate date, birthdate date, termdate date (NULL while employed).

Headcount over time is built from +1 (hire) and -1 (termination) events per
month and a running sum over the month calendar, so the work is one
aggregate over employees and a window over months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions import count_when, ratio_round, rnd

# salary multipliers by education level
EDUCATION_MULTIPLIERS = {"High School": 1.0, "Bachelor": 1.1, "Master": 1.25, "PhD": 1.4}


def _active(as_of: dt.date) -> F.Column:
    return F.col("termdate").isNull() | (F.col("termdate") > F.lit(as_of))


def attrition(emps: DataFrame, as_of: dt.date, by: str = "department") -> DataFrame:
    """Active and terminated employees and the termination rate per
    ``by`` ('department', 'job_title' or 'hire_year')."""
    key = F.year("hiredate").cast("string") if by == "hire_year" else F.col(by)
    return (emps.groupBy(key.alias("group"))
            .agg(F.count(F.lit(1)).alias("employees"), count_when(_active(as_of)).alias("active"),
                 count_when(~_active(as_of)).alias("terminated"))
            .withColumn("termination_rate_pct", ratio_round("terminated", "employees", 2, 100))
            .select(F.lit(by).alias("dimension"), "*"))


def headcount(emps: DataFrame) -> DataFrame:
    """Monthly hires, terminations and end-of-month headcount over the whole
    span of hire and termination dates."""
    ev = emps.select(F.inline(F.array(
        F.struct(F.trunc("hiredate", "month").alias("m"), F.lit(1).alias("h"), F.lit(0).alias("t")),
        F.struct(F.trunc("termdate", "month").alias("m"), F.lit(0).alias("h"), F.lit(1).alias("t")))))
    ev = ev.filter(F.col("m").isNotNull())
    monthly = ev.groupBy("m").agg(F.sum("h").alias("hires"), F.sum("t").alias("terminations"))
    bounds = ev.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    j = months.join(monthly, "m", "left").select(
        F.col("m").alias("month_start"), F.coalesce("hires", F.lit(0)).cast("long").alias("hires"),
        F.coalesce("terminations", F.lit(0)).cast("long").alias("terminations"))
    return j.withColumn("headcount", F.sum(F.col("hires") - F.col("terminations")).over(w))


def headcount_mix(emps: DataFrame, as_of: dt.date) -> DataFrame:
    """Active headcount by gender, performance, overtime and state, with
    shares, and mean salary by education level."""
    act = emps.filter(_active(as_of))
    dims = ["gender", "performance_rating", "overtime", "state"]
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
    g = act.select(F.inline(pairs), "salary").groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("employees"), rnd(F.avg("salary"), 2).alias("avg_salary"))
    g = g.withColumn("share_pct", rnd(F.col("employees") * 100.0 / F.sum("employees").over(
        Window.partitionBy("dimension")), 2))
    edu = act.groupBy(F.col("education_level").alias("value")).agg(
        F.count(F.lit(1)).alias("employees"), rnd(F.avg("salary"), 2).alias("avg_salary"))
    edu = edu.select(F.lit("education_level").alias("dimension"), "value", "employees", "avg_salary",
                     F.lit(None).cast("double").alias("share_pct"))
    return g.unionByName(edu)


def derive_fields(emps: DataFrame, as_of: dt.date, multipliers: dict | None = None,
                  age_rate: float = 0.01, min_tenure_days: int = 180) -> DataFrame:
    """Per employee: age in completed years at ``as_of``; a termination date
    no earlier than hire plus ``min_tenure_days``; and pay scaled by the
    education multiplier and by ``age_rate`` per year over 25, never below
    the base salary."""
    mult = multipliers or EDUCATION_MULTIPLIERS
    m = F.create_map(*[x for k, v in mult.items() for x in (F.lit(k), F.lit(float(v)))])
    asof = F.lit(as_of)
    years = F.year(asof) - F.year("birthdate")
    before_birthday = (F.month(asof) < F.month("birthdate")) | (
        (F.month(asof) == F.month("birthdate")) & (F.dayofmonth(asof) < F.dayofmonth("birthdate")))
    age = (years - F.when(before_birthday, 1).otherwise(0)).cast("int")
    scaled = (F.col("salary") * F.coalesce(m[F.col("education_level")], F.lit(1.0))
              * (1 + age_rate * F.greatest(age - 25, F.lit(0))))
    return emps.select(
        "employee_id", age.alias("age"), "hiredate",
        F.when(F.col("termdate").isNotNull(),
               F.greatest("termdate", F.date_add("hiredate", min_tenure_days))).alias("termdate"),
        "salary", rnd(F.greatest(scaled, F.col("salary").cast("double")), 2).alias("adjusted_salary"))
