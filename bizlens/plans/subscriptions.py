"""Streaming-service subscription journeys.

Plans: 0 trial, 1 basic monthly, 2 pro monthly, 3 pro annual, 4 churn.  A
plan lasts until the customer's next row.  Journeys are ordered by
(start_date, plan_id); positions and neighbouring plans come from
:func:`with_neighbors`, bucketed by month so a customer with a very long
history never lands in one task whole.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import count_when, half_up_div, ratio_round
from bizlens.functions import sqltext as sq
from bizlens.operators.basics import month_spine, with_scalars
from bizlens.operators.sequence import with_neighbors
from bizlens.sources import read_table

# plan names by plan_id
PLAN_NAMES = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}
TRIAL, BASIC, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4


def subscriptions_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriptions").distinct()


def plan_name(plan: F.Column) -> F.Column:
    m = F.create_map(*[x for k, v in PLAN_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return m[plan]


def journeys(subs: DataFrame) -> DataFrame:
    """Every plan row with its step, previous plan, end date (the next
    row's start) and days held."""
    n = with_neighbors(subs, "customer_id", ["start_date", "plan_id"], ["plan_id", "start_date"],
                       bucket=F.trunc("start_date", "month"), next_prefix="next_",
                       prev_prefix="prev_", position="step")
    return n.select("customer_id", "step", "plan_id", plan_name(F.col("plan_id")).alias("plan_name"),
                    "start_date", F.col("next_start_date").alias("end_date"), "prev_plan_id",
                    F.datediff("next_start_date", "start_date").alias("days_held"),
                    "next_plan_id")


def subs_plan_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's plan journey."""
    return journeys(subscriptions_once(spark, data_dir)).drop("next_plan_id")


_SQL_J = """
s AS (SELECT DISTINCT * FROM subscriptions),
j AS (SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS step, plan_id,
             CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly'
                          WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name,
             start_date, lead(start_date) OVER w AS end_date, lag(plan_id) OVER w AS prev_plan_id,
             CAST(lead(start_date) OVER w - start_date AS INTEGER) AS days_held,
             lead(plan_id) OVER w AS next_plan_id
      FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id))"""

SUBS_PLAN_INTERVALS_SQL = f"""WITH {_SQL_J}
SELECT customer_id, step, plan_id, plan_name, start_date, end_date, prev_plan_id, days_held FROM j
"""


# --------------------------------------------------------------------------
def subs_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned customers, and those who churned straight after the trial."""
    j = journeys(subscriptions_once(spark, data_dir))
    per = j.groupBy("customer_id").agg(
        F.max((F.col("plan_id") == CHURN).cast("int")).alias("churned"),
        F.max(((F.col("plan_id") == TRIAL) & (F.col("next_plan_id") == CHURN)).cast("int")).alias("after_trial"))
    a = per.agg(F.count(F.lit(1)).alias("customers"), F.sum("churned").cast("long").alias("churned"),
                F.sum("after_trial").cast("long").alias("churned_after_trial"))
    return a.select("customers", "churned", ratio_round("churned", "customers", 1, 100).alias("churn_pct"),
                    "churned_after_trial",
                    ratio_round("churned_after_trial", "customers", 1, 100).alias("after_trial_pct"))


SUBS_CHURN_SQL = f"""WITH {_SQL_J},
p AS (SELECT customer_id, max(CAST(plan_id = 4 AS INTEGER)) AS ch,
             max(CAST(plan_id = 0 AND coalesce(next_plan_id = 4, false) AS INTEGER)) AS aft FROM j GROUP BY customer_id),
a AS (SELECT count(*) AS customers, sum(ch)::BIGINT AS churned, sum(aft)::BIGINT AS cat FROM p)
SELECT customers, churned, {sq.ratio_round("churned", "customers", 1, 100)} AS churn_pct,
       cat AS churned_after_trial, {sq.ratio_round("cat", "customers", 1, 100)} AS after_trial_pct FROM a
"""


# --------------------------------------------------------------------------
def subs_plan_snapshot(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Each customer's plan on ``as_of``, counted per plan as a share of all
    customers ever seen.  The current plan is a partial aggregate (the
    latest row on or before the date), not a window."""
    s = subscriptions_once(spark, data_dir)
    total = s.agg(F.count_distinct("customer_id").alias("all_c"))
    cur = (s.filter(F.col("start_date") <= F.lit(as_of)).groupBy("customer_id")
           .agg(F.max(F.struct("start_date", "plan_id")).alias("c")))
    g = cur.groupBy(F.col("c.plan_id").alias("plan_id")).agg(F.count(F.lit(1)).alias("customers"))
    return g.crossJoin(total).select("plan_id", "customers",
                                     ratio_round("customers", "all_c", 1, 100).alias("pct_of_all"))


SUBS_PLAN_SNAPSHOT_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM subscriptions),
c AS (SELECT customer_id, arg_max(plan_id, (start_date, plan_id)) AS plan_id FROM s
      WHERE start_date <= DATE '2020-12-31' GROUP BY customer_id),
t AS (SELECT count(DISTINCT customer_id) AS all_c FROM s)
SELECT plan_id, count(*) AS customers, {sq.ratio_round("count(*)", "any_value(all_c)", 1, 100)} AS pct_of_all
FROM c, t GROUP BY plan_id
"""


# --------------------------------------------------------------------------
def subs_plan_starts(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2020, 12, 31),
                     until: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Trial starts per month, plan starts after ``since``, annual upgrades
    up to ``until`` and the customer count, as (kind, label, value) rows."""
    s = subscriptions_once(spark, data_dir)
    trials = (s.filter(F.col("plan_id") == TRIAL)
              .groupBy(F.date_format("start_date", "yyyy-MM").alias("label"))
              .agg(F.count(F.lit(1)).alias("value")).select(F.lit("trial_starts").alias("kind"), "label", "value"))
    after = (s.filter(F.col("start_date") > F.lit(since))
             .groupBy(F.col("plan_id").cast("string").alias("label"))
             .agg(F.count(F.lit(1)).alias("value")).select(F.lit("starts_after").alias("kind"), "label", "value"))
    totals = s.agg(
        F.count_distinct(F.when((F.col("plan_id") == PRO_ANNUAL) & (F.col("start_date") <= F.lit(until)),
                                F.col("customer_id"))).alias("u"),
        F.count_distinct("customer_id").alias("c"))
    rest = totals.select(F.inline(F.array(
        F.struct(F.lit("annual_upgrades").alias("kind"), F.lit("ALL").alias("label"), F.col("u").alias("value")),
        F.struct(F.lit("customers").alias("kind"), F.lit("ALL").alias("label"), F.col("c").alias("value")))))
    return trials.unionByName(after).unionByName(rest)


SUBS_PLAN_STARTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM subscriptions)
SELECT 'trial_starts' AS kind, strftime(start_date, '%Y-%m') AS label, count(*) AS value FROM s WHERE plan_id = 0 GROUP BY 2
UNION ALL SELECT 'starts_after', CAST(plan_id AS VARCHAR), count(*) FROM s WHERE start_date > DATE '2020-12-31' GROUP BY 2
UNION ALL SELECT 'annual_upgrades', 'ALL', count(DISTINCT customer_id) FROM s WHERE plan_id = 3 AND start_date <= DATE '2020-12-31'
UNION ALL SELECT 'customers', 'ALL', count(DISTINCT customer_id) FROM s
"""


# --------------------------------------------------------------------------
def subs_time_to_annual(spark: SparkSession, data_dir: str, width: int = 30) -> DataFrame:
    """Days from trial start to the first pro annual plan: 30-day buckets
    with the overall mean repeated on every row."""
    s = subscriptions_once(spark, data_dir)
    per = s.groupBy("customer_id").agg(
        F.min(F.when(F.col("plan_id") == TRIAL, F.col("start_date"))).alias("t0"),
        F.min(F.when(F.col("plan_id") == PRO_ANNUAL, F.col("start_date"))).alias("t3"))
    d = per.filter(F.col("t0").isNotNull() & F.col("t3").isNotNull()) \
        .select(F.datediff("t3", "t0").alias("days"))
    mean = d.agg((half_up_div(F.sum("days") * 100, F.count(F.lit(1))) / 100.0).alias("avg_days"))
    b = (d.groupBy((F.floor(F.col("days") / width) + 1).cast("int").alias("bucket_no"))
         .agg(F.count(F.lit(1)).alias("customers")))
    return b.crossJoin(mean).select(
        "bucket_no", ((F.col("bucket_no") - 1) * width).cast("int").alias("min_days"),
        (F.col("bucket_no") * width - 1).cast("int").alias("max_days"), "customers", "avg_days")


SUBS_TIME_TO_ANNUAL_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM subscriptions),
p AS (SELECT customer_id, min(start_date) FILTER (WHERE plan_id = 0) AS t0,
             min(start_date) FILTER (WHERE plan_id = 3) AS t3 FROM s GROUP BY customer_id),
d AS (SELECT CAST(t3 - t0 AS BIGINT) AS days FROM p WHERE t0 IS NOT NULL AND t3 IS NOT NULL),
m AS (SELECT {sq.half_up_div("sum(days) * 100", "count(*)")} / 100.0 AS avg_days FROM d)
SELECT CAST(floor(days / 30) + 1 AS INTEGER) AS bucket_no, CAST(floor(days / 30) * 30 AS INTEGER) AS min_days,
       CAST(floor(days / 30) * 30 + 29 AS INTEGER) AS max_days, count(*) AS customers, any_value(avg_days) AS avg_days
FROM d, m GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------
def subs_transitions(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Counts and shares of the plan following each plan, with those whose
    new plan started in ``year`` (pro monthly to basic monthly in the year
    is the year's downgrade count)."""
    j = journeys(subscriptions_once(spark, data_dir)).filter(F.col("next_plan_id").isNotNull())
    g = j.groupBy(F.col("plan_id").alias("from_plan_id"), F.col("next_plan_id").alias("to_plan_id")).agg(
        F.count(F.lit(1)).alias("transitions"),
        count_when(F.year("end_date") == year).alias("in_year"))
    out_total = g.groupBy("from_plan_id").agg(F.sum("transitions").alias("_out"))
    return g.join(out_total, "from_plan_id").select(
        "from_plan_id", "to_plan_id", "transitions",
        ratio_round("transitions", "_out", 1, 100).alias("share_pct"), "in_year")


SUBS_TRANSITIONS_SQL = f"""WITH {_SQL_J},
g AS (SELECT plan_id AS from_plan_id, next_plan_id AS to_plan_id, count(*) AS transitions,
             count(*) FILTER (WHERE year(end_date) = 2020) AS in_year
      FROM j WHERE next_plan_id IS NOT NULL GROUP BY ALL)
SELECT from_plan_id, to_plan_id, transitions,
       {sq.ratio_round("transitions", "sum(transitions) OVER (PARTITION BY from_plan_id)", 1, 100)} AS share_pct, in_year
FROM g
"""


# --------------------------------------------------------------------------
# price of a plan and the months between its charges
PRICES = {BASIC: (9.90, 1), PRO_MONTHLY: (19.90, 1), PRO_ANNUAL: (199.00, 12)}


def charges(subs: DataFrame, prices: dict[int, tuple[float, int]] = PRICES) -> DataFrame:
    """Every charge due while a plan runs: on its start date and every one or
    twelve months after it, on the start date's day or the month's last.

    A plan runs up to the day before the customer's next one, the last plan
    up to the latest start in the table.  Charges are counted from the start
    date each time, so a month that is too short doesn't move later ones."""
    price = F.create_map(*(x for plan, terms in prices.items() for x in (
        F.lit(plan), F.struct(F.lit(terms[0]).alias("amount"), F.lit(terms[1]).alias("months")))))
    last_day = subs.agg(F.max("start_date").alias("last_day"))
    plans = with_scalars(journeys(subs).where(F.col("plan_id").isin(*prices)), last_day).select(
        "customer_id", "plan_id", "start_date", price[F.col("plan_id")].alias("price"),
        F.coalesce(F.date_sub("end_date", 1), "last_day").alias("until"))
    months = F.greatest(F.lit(0), 12 * (F.year("until") - F.year("start_date")) + F.month("until") - F.month("start_date"))
    due = plans.select("*", F.explode(F.sequence(F.lit(0), months, F.col("price.months"))).alias("month"))
    return (due.select("customer_id", F.add_months("start_date", F.col("month")).alias("charge_date"), "plan_id",
                       "price.amount", "until").where("charge_date <= until").drop("until"))


def subs_billing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every charge due from every customer's plan history."""
    return charges(subscriptions_once(spark, data_dir))


SUBS_BILLING_JOB_SQL = f"""WITH {_SQL_J},
p AS (SELECT customer_id, plan_id, start_date, CASE plan_id WHEN 3 THEN 12 ELSE 1 END AS months,
             CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 ELSE 199.00 END::DOUBLE AS amount,
             coalesce(end_date - 1, (SELECT max(start_date) FROM subscriptions)) AS until FROM j WHERE plan_id IN (1, 2, 3)),
c AS (SELECT *, unnest(range(0, 1200)) AS k FROM p WHERE until >= start_date)
SELECT customer_id, CAST(start_date + to_months(CAST(k * months AS INTEGER)) AS DATE) AS charge_date, plan_id, amount
FROM c WHERE start_date + to_months(CAST(k * months AS INTEGER)) <= until
"""


# --------------------------------------------------------------------------
def revenue_movement(subs: DataFrame, prices: dict[int, tuple[float, int]] = PRICES) -> DataFrame:
    """Monthly recurring revenue at the start and end of every month, and the
    new, expanded, contracted and churned revenue between them.

    ``prices`` holds price and months paid for by plan; other plans bring
    nothing.  A customer who comes back counts as new.  A month's end sees the
    last plan begun by then, of several begun on one day the highest.  Values
    are summed in whole parts of a cent, so the columns add up exactly."""
    parts = 100 * math.lcm(*(months for _, months in prices.values()))
    value = F.lit(0).cast("long")
    for plan, (price, months) in prices.items():
        value = F.when(F.col("plan_id") == plan, F.lit(round(price * 100) * parts // 100 // months)).otherwise(value)
    ends = subs.groupBy("customer_id", F.trunc("start_date", "month").alias("month_start")).agg(
        F.max(F.struct("start_date", "plan_id"))["plan_id"].alias("plan_id")).select("customer_id", "month_start", value.alias("now"))
    # a customer has at most one row for each month of the calendar
    before = F.lag("now", 1, 0).over(Window.partitionBy("customer_id").orderBy("month_start"))
    change, was = F.col("now") - F.col("was"), F.col("was")
    total = lambda when, amount: F.sum(F.when(when, amount).otherwise(0))
    moved = ends.withColumn("was", before).groupBy("month_start").agg(
        total((was == 0) & (change > 0), change).alias("new_revenue"), total((was > 0) & (change > 0), change).alias("expansion"),
        total((change < 0) & (F.col("now") > 0), -change).alias("contraction"),
        total((change < 0) & (F.col("now") == 0), -change).alias("churned"))
    months = month_spine(subs.agg(F.trunc(F.min("start_date"), "month").alias("lo"), F.trunc(F.max("start_date"), "month").alias("hi")),
                         "lo", "hi")
    every = months.join(moved, "month_start", "left").fillna(0)
    net = F.col("new_revenue") + F.col("expansion") - F.col("contraction") - F.col("churned")
    every = every.withColumn("closing", F.sum(net).over(Window.orderBy("month_start"))).withColumn("opening", F.col("closing") - net)
    return every.select("month_start", *((F.col(c) / parts).alias(c) for c in (
        "opening", "new_revenue", "expansion", "contraction", "churned", "closing")))


def subs_revenue_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring revenue per month and what moved it."""
    return revenue_movement(read_table(spark, data_dir, "subscriptions"))


SUBS_REVENUE_MOVEMENT_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(start_date)), max(start_date), INTERVAL 1 MONTH)) AS DATE)
                  AS month_start FROM subscriptions),
v AS (SELECT month_start, c.customer_id,
             (SELECT CASE arg_max(plan_id, (start_date, plan_id)) WHEN 1 THEN 9.9::DOUBLE WHEN 2 THEN 19.9 WHEN 3 THEN 199 / 12.0 ELSE 0 END
              FROM subscriptions s WHERE s.customer_id = c.customer_id AND s.start_date < month_start + INTERVAL 1 MONTH) AS now
      FROM m, (SELECT DISTINCT customer_id FROM subscriptions) c),
w AS (SELECT *, lag(now, 1, 0) OVER (PARTITION BY customer_id ORDER BY month_start) AS was FROM v)
SELECT month_start, sum(was) AS opening, coalesce(sum(now) FILTER (WHERE was = 0), 0) AS new_revenue,
       coalesce(sum(now - was) FILTER (WHERE was > 0 AND now > was), 0) AS expansion,
       coalesce(sum(was - now) FILTER (WHERE now > 0 AND now < was), 0) AS contraction,
       coalesce(sum(was) FILTER (WHERE now = 0), 0) AS churned, sum(now) AS closing
FROM w GROUP BY month_start
"""
