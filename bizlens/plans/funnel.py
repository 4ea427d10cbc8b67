"""App activation funnel and retention over a teen fintech app's activity.

Everything keys on a per-user summary built with partial aggregates: the
first transaction is the minimum of an ordered struct, counts and failures
are sums, and "active" (three transactions inside 30 days) is decided on a
per-(user, day) table whose size per user is bounded by the number of
days, so one very active user cannot overload a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import count_when, mean_money, norm_lower, ratio_round
from bizlens.functions import sqltext as sq
from bizlens.operators.basics import with_scalars
from bizlens.session import run_folder
from bizlens.sources import SCHEMAS, read_table, table_path, write_table

ACTIVE_ROWS, ACTIVE_DAYS = 3, 30


def activity_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity with exact repeated rows collapsed and status normalised."""
    return prepare(read_table(spark, data_dir, "user_activity"))


def prepare(raw: DataFrame) -> DataFrame:
    return raw.distinct().withColumn("st", norm_lower("status"))


def age_group(age: Column) -> Column:
    """'11-14' up to 14, '15-19' above, NULL when age is unknown."""
    return F.when(age <= 14, "11-14").when(age > 14, "15-19")


def _first_row() -> Column:
    return F.min(F.struct("transaction_date", "transaction_type", "amount_inr", "st"))


def active_users(act: DataFrame) -> DataFrame:
    """Users with three rows whose dates span at most 30 days.

    Rows are counted per (user, day); a window per user over those days
    sums the rows dated in [d, d + 30] for every day d."""
    daily = act.groupBy("user_id", "transaction_date").agg(F.count(F.lit(1)).alias("n"))
    w = (Window.partitionBy("user_id").orderBy(F.unix_date("transaction_date"))
         .rangeBetween(0, ACTIVE_DAYS))
    return (daily.withColumn("span", F.sum("n").over(w))
            .groupBy("user_id").agg(F.max(F.col("span") >= ACTIVE_ROWS).alias("is_active")))


def user_summary(act: DataFrame) -> DataFrame:
    """One row per user: transactions, first and last date, first status,
    active flag, failed transactions and the largest age seen."""
    per = act.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.min("transaction_date").alias("first_txn_date"),
        F.max("transaction_date").alias("last_txn_date"),
        _first_row().alias("_first"),
        count_when(F.col("st") != "success").alias("failed_txns"),
        F.max("age").alias("age"))
    return per.join(active_users(act), "user_id").select(
        "user_id", "txns", "first_txn_date", "last_txn_date",
        F.col("_first.st").alias("first_status"), "is_active", "failed_txns", "age")


def funnel_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user summary straight from the activity table."""
    return user_summary(activity_once(spark, data_dir))


def activation(users: DataFrame) -> DataFrame:
    """The activation funnel in one row."""
    one = F.col("txns") == 1
    a = users.agg(
        F.count(F.lit(1)).alias("users"),
        count_when(F.col("txns") >= 2).alias("second_txn_users"),
        count_when(F.col("is_active")).alias("active_users"),
        count_when(one).alias("one_txn_users"),
        count_when(one & (F.col("first_status") != "success")).alias("failed_first_n"))
    z = lambda c: F.coalesce(c, F.lit(0.0))
    return a.select(
        "users", "second_txn_users", "active_users", "one_txn_users", "failed_first_n",
        z(ratio_round("failed_first_n", "one_txn_users", 1, 100)).alias("churn_after_fail_pct"),
        ratio_round("second_txn_users", "users", 1, 100).alias("first_to_second_pct"),
        z(ratio_round("active_users", "second_txn_users", 1, 100)).alias("second_to_active_pct"),
        ratio_round("active_users", "users", 1, 100).alias("overall_active_pct"))


def funnel_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, second transaction, active users and one-time users."""
    return activation(funnel_user_summary(spark, data_dir))


def failure_rates(act: DataFrame) -> DataFrame:
    """Failure share per (age group, type), plus 'ALL' age groups per type."""
    grp = age_group(F.col("age"))
    cells = F.array(F.struct(grp.alias("age_group")), F.struct(F.lit("ALL").alias("age_group")))
    return (act.select(F.inline(cells), "transaction_type", "st")
            .groupBy("age_group", "transaction_type")
            .agg(F.count(F.lit(1)).alias("txns"),
                 count_when(F.col("st") != "success").alias("failures"))
            .withColumn("failure_rate_pct", ratio_round("failures", "txns", 2, 100)))


def funnel_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of transactions that did not succeed by type and age group."""
    return failure_rates(activity_once(spark, data_dir))


def first_vs_repeat(act: DataFrame) -> DataFrame:
    """Failure rate of each user's first attempt at a type against later
    attempts of that type."""
    per = act.groupBy("user_id", "transaction_type").agg(
        F.count(F.lit(1)).alias("n"),
        count_when(F.col("st") != "success").alias("fails"),
        _first_row().alias("_first"))
    first_failed = (F.col("_first.st") != "success").cast("int")
    g = per.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("first_attempts"),
        F.sum(first_failed).alias("ff"),
        F.sum(F.col("n") - 1).alias("repeat_attempts"),
        F.sum(F.col("fails") - first_failed).alias("rf"))
    first_rate = F.col("ff") * 100.0 / F.col("first_attempts")
    rep_rate = F.coalesce(F.try_divide(F.col("rf") * 100.0, F.col("repeat_attempts")), F.lit(0.0))
    return g.select(
        "transaction_type", "first_attempts",
        ratio_round("ff", "first_attempts", 1, 100).alias("first_fail_pct"),
        F.col("repeat_attempts").cast("long"),
        F.coalesce(ratio_round("rf", "repeat_attempts", 1, 100), F.lit(0.0)).alias("repeat_fail_pct"),
        F.round(first_rate - rep_rate, 1).alias("gap_pts"))


def funnel_first_vs_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """First attempt against repeat attempts, per transaction type."""
    return first_vs_repeat(activity_once(spark, data_dir))


def feature_adoption(raw: DataFrame) -> DataFrame:
    """Distinct users of each feature as a share of all users."""
    total = raw.agg(F.count_distinct("user_id").alias("all_users"))
    g = (raw.filter(F.col("feature_used").isNotNull()).groupBy(F.col("feature_used").alias("feature"))
         .agg(F.count_distinct("user_id").alias("unique_users")))
    return g.crossJoin(total).select(
        "feature", "unique_users", ratio_round("unique_users", "all_users", 1, 100).alias("adoption_pct"))


def funnel_feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature adoption over every activity row."""
    return feature_adoption(read_table(spark, data_dir, "user_activity"))


def cohort_comparison(act: DataFrame) -> DataFrame:
    """Younger against older teen cohorts."""
    return (act.groupBy(age_group(F.col("age")).alias("age_group"))
            .agg(F.count_distinct("user_id").alias("users"),
                 mean_money("amount_inr", 1).alias("avg_amount"),
                 mean_money("app_session_length", 1).alias("avg_session"),
                 count_when(F.col("st") == "success").alias("ok"),
                 F.count(F.lit(1)).alias("rows"))
            .select("age_group", "users", "avg_amount", "avg_session",
                    ratio_round("ok", "rows", 1, 100).alias("success_rate_pct"),
                    ratio_round("rows", "users", 1).alias("avg_txn_per_user")))


def funnel_cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort comparison by age group."""
    return cohort_comparison(activity_once(spark, data_dir))


def retention_by_first_outcome(users: DataFrame) -> DataFrame:
    """Repeat rate after a successful against a failed first transaction."""
    ok = F.col("first_status") == "success"
    rep = F.col("txns") > 1
    a = users.agg(count_when(ok).alias("users_first_success"),
                  count_when(~ok).alias("users_first_fail"),
                  count_when(ok & rep).alias("rs"), count_when(~ok & rep).alias("rf"))
    rate = lambda n, d: F.coalesce(F.try_divide(F.col(n) * 100.0, F.col(d)), F.lit(0.0))
    return a.select(
        "users_first_success", "users_first_fail",
        F.coalesce(ratio_round("rs", "users_first_success", 1, 100), F.lit(0.0)).alias("pct_repeat_after_success"),
        F.coalesce(ratio_round("rf", "users_first_fail", 1, 100), F.lit(0.0)).alias("pct_repeat_after_fail"),
        F.round(rate("rs", "users_first_success") - rate("rf", "users_first_fail"), 1).alias("gap_pts"))


def funnel_retention_by_first_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention split by the outcome of the first transaction."""
    return retention_by_first_outcome(funnel_user_summary(spark, data_dir))


def funnel_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly app-health run: read activity with the declared schema,
    deduplicate, publish the per-user table and the funnel, failure,
    adoption, cohort and retention tables.  Returns the per-user table."""
    out = out_dir or run_folder(spark, "funnel-report")
    raw = spark.read.schema(SCHEMAS["user_activity"]).parquet(table_path(data_dir, "user_activity"))
    act = prepare(raw)
    write_table(user_summary(act), f"{out}/users")
    users = spark.read.parquet(f"{out}/users")
    write_table(activation(users), f"{out}/activation")
    write_table(failure_rates(act), f"{out}/failure_rates")
    write_table(feature_adoption(raw), f"{out}/feature_adoption")
    write_table(cohort_comparison(act), f"{out}/cohort_comparison")
    write_table(retention_by_first_outcome(users), f"{out}/retention_by_first_outcome")
    return users


# ---- SQL statements of the same results -------------------------------------
_SQL_USERS = f"""
a AS (SELECT DISTINCT * FROM user_activity),
a2 AS (SELECT *, lower(trim(status)) AS st FROM a),
dl AS (SELECT user_id, transaction_date, count(*) AS n FROM a2 GROUP BY ALL),
act AS (SELECT user_id, bool_or(span >= 3) AS is_active FROM (
          SELECT user_id, sum(n) OVER (PARTITION BY user_id ORDER BY transaction_date
                 RANGE BETWEEN CURRENT ROW AND INTERVAL 30 DAY FOLLOWING) AS span FROM dl) GROUP BY user_id),
u AS (SELECT user_id, count(*) AS txns, min(transaction_date) AS first_txn_date, max(transaction_date) AS last_txn_date,
             arg_min(st, (transaction_date, transaction_type, amount_inr, st)) AS first_status,
             count(*) FILTER (WHERE st <> 'success') AS failed_txns, max(age) AS age
      FROM a2 GROUP BY user_id),
users AS (SELECT u.user_id, txns, first_txn_date, last_txn_date, first_status, is_active, failed_txns, age
          FROM u JOIN act USING (user_id))"""

FUNNEL_REPORT_JOB_SQL = f"WITH {_SQL_USERS}\nSELECT * FROM users\n"

FUNNEL_ACTIVATION_SQL = f"""WITH {_SQL_USERS},
c AS (SELECT count(*) AS users, count(*) FILTER (WHERE txns >= 2) AS s, count(*) FILTER (WHERE is_active) AS ac,
             count(*) FILTER (WHERE txns = 1) AS o, count(*) FILTER (WHERE txns = 1 AND first_status <> 'success') AS f
      FROM users)
SELECT users, s AS second_txn_users, ac AS active_users, o AS one_txn_users, f AS failed_first_n,
       coalesce({sq.ratio_round("f", "o", 1, 100)}, 0) AS churn_after_fail_pct,
       {sq.ratio_round("s", "users", 1, 100)} AS first_to_second_pct,
       coalesce({sq.ratio_round("ac", "s", 1, 100)}, 0) AS second_to_active_pct,
       {sq.ratio_round("ac", "users", 1, 100)} AS overall_active_pct
FROM c
"""

_AGE = "CASE WHEN age <= 14 THEN '11-14' WHEN age > 14 THEN '15-19' END"

FUNNEL_FAILURE_RATES_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM user_activity),
b AS (SELECT {_AGE} AS age_group, transaction_type, lower(trim(status)) AS st FROM a
      UNION ALL SELECT 'ALL', transaction_type, lower(trim(status)) FROM a)
SELECT age_group, transaction_type, count(*) AS txns, count(*) FILTER (WHERE st <> 'success') AS failures,
       {sq.ratio_round("count(*) FILTER (WHERE st <> 'success')", "count(*)", 2, 100)} AS failure_rate_pct
FROM b GROUP BY ALL
"""

FUNNEL_FIRST_VS_REPEAT_SQL = f"""
WITH a AS (SELECT *, lower(trim(status)) AS st FROM (SELECT DISTINCT * FROM user_activity)),
p AS (SELECT user_id, transaction_type, count(*) AS n, count(*) FILTER (WHERE st <> 'success') AS fails,
             CAST(arg_min(st, (transaction_date, transaction_type, amount_inr, st)) <> 'success' AS INTEGER) AS ff
      FROM a GROUP BY ALL),
g AS (SELECT transaction_type, count(*) AS fa, sum(ff) AS ff, sum(n - 1) AS ra, sum(fails - ff) AS rf FROM p GROUP BY ALL)
SELECT transaction_type, fa AS first_attempts, {sq.ratio_round("ff", "fa", 1, 100)} AS first_fail_pct,
       ra::BIGINT AS repeat_attempts, coalesce({sq.ratio_round("rf", "ra", 1, 100)}, 0) AS repeat_fail_pct,
       round(ff * 100.0 / fa - coalesce(rf * 100.0 / nullif(ra, 0), 0), 1) AS gap_pts
FROM g
"""

FUNNEL_FEATURE_ADOPTION_SQL = f"""
WITH t AS (SELECT count(DISTINCT user_id) AS all_users FROM user_activity)
SELECT feature_used AS feature, count(DISTINCT user_id) AS unique_users,
       {sq.ratio_round("count(DISTINCT user_id)", "any_value(all_users)", 1, 100)} AS adoption_pct
FROM user_activity, t WHERE feature_used IS NOT NULL GROUP BY feature_used
"""

FUNNEL_COHORT_COMPARISON_SQL = f"""
WITH a AS (SELECT *, lower(trim(status)) AS st FROM (SELECT DISTINCT * FROM user_activity))
SELECT {_AGE} AS age_group, count(DISTINCT user_id) AS users, {sq.mean_money("amount_inr", 1)} AS avg_amount,
       {sq.mean_money("app_session_length", 1)} AS avg_session,
       {sq.ratio_round("count(*) FILTER (WHERE st = 'success')", "count(*)", 1, 100)} AS success_rate_pct,
       {sq.ratio_round("count(*)", "count(DISTINCT user_id)", 1)} AS avg_txn_per_user
FROM a GROUP BY 1
"""

FUNNEL_RETENTION_BY_FIRST_OUTCOME_SQL = f"""WITH {_SQL_USERS},
c AS (SELECT count(*) FILTER (WHERE first_status = 'success') AS us, count(*) FILTER (WHERE first_status <> 'success') AS uf,
             count(*) FILTER (WHERE first_status = 'success' AND txns > 1) AS rs,
             count(*) FILTER (WHERE first_status <> 'success' AND txns > 1) AS rf FROM users)
SELECT us AS users_first_success, uf AS users_first_fail,
       coalesce({sq.ratio_round("rs", "us", 1, 100)}, 0) AS pct_repeat_after_success,
       coalesce({sq.ratio_round("rf", "uf", 1, 100)}, 0) AS pct_repeat_after_fail,
       round(coalesce(rs * 100.0 / nullif(us, 0), 0) - coalesce(rf * 100.0 / nullif(uf, 0), 0), 1) AS gap_pts
FROM c
"""


# --------------------------------------------------------------------------
def cohort_retention(activity: DataFrame) -> DataFrame:
    """Share of the users who signed up in a month that transact in that month
    and in each later one, up to the latest month with a transaction.

    A user signed up on the earliest of their sign-up dates.  Every
    transaction counts, failed ones too, but none from before the sign-up
    month.  Months in which nobody of a cohort was active have a row too."""
    users = activity.groupBy("user_id").agg(
        F.trunc(F.min("signup_date"), "month").alias("cohort_month"),
        F.collect_set(F.trunc("transaction_date", "month")).alias("months"))  # no more than the calendar has
    month_no = lambda month: F.months_between(month, "cohort_month").cast("int")
    active = users.select("cohort_month", F.explode("months").alias("month")).where("month >= cohort_month").groupBy(
        "cohort_month", month_no(F.col("month")).alias("month_no")).agg(F.count(F.lit(1)).alias("active_users"))
    last = activity.agg(F.trunc(F.max("transaction_date"), "month").alias("last"))
    cohorts = with_scalars(users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("users")), last).where("cohort_month <= last")
    every = cohorts.select("cohort_month", F.explode(F.sequence(F.lit(0), month_no(F.col("last")))).alias("month_no"), "users")
    return every.join(active, ["cohort_month", "month_no"], "left").fillna(0, ["active_users"]).select(
        "cohort_month", "month_no", "users", "active_users", (100 * F.col("active_users") / F.col("users")).alias("retention_pct"))


def funnel_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of each sign-up month's users, month by month."""
    return cohort_retention(read_table(spark, data_dir, "user_activity"))


FUNNEL_COHORT_RETENTION_SQL = """
WITH u AS (SELECT user_id, date_trunc('month', min(signup_date)) AS cohort FROM user_activity GROUP BY user_id),
n AS (SELECT cohort, count(*) AS users FROM u GROUP BY cohort),
m AS (SELECT cohort, users, unnest(generate_series(cohort, (SELECT max(transaction_date) FROM user_activity), INTERVAL 1 MONTH)) AS month
      FROM n),
a AS (SELECT cohort, date_trunc('month', transaction_date) AS month, count(DISTINCT user_id) AS active
      FROM user_activity JOIN u USING (user_id) GROUP BY ALL)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INT) AS month_no, users,
       coalesce(active, 0) AS active_users, 100.0 * coalesce(active, 0) / users AS retention_pct
FROM m LEFT JOIN a USING (cohort, month)
"""


# --------------------------------------------------------------------------
REMINDER_AFTER, CASHBACK_AFTER, RETURN_WITHIN = 1, 3, 30  # days after a failed first transaction


def nudges(activity: DataFrame) -> DataFrame:
    """Messages to users whose first transaction did not succeed: a reminder,
    and a cashback offer if they have stayed away until then.

    Repeated rows count once.  Of several rows on the first day, the first by
    type, amount and status counts.  Messages due after the latest
    transaction of the table are left to a later run."""
    once = activity.distinct().withColumn("status", norm_lower("status"))
    days = once.groupBy("user_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.struct("transaction_type", "amount_inr", "status")).alias("first"))
    # a user has at most one entry for each day of the calendar
    users = days.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("transaction_date", "rows", "first"))).alias("days"))
    first = F.col("days")[0]
    again = F.when(first["rows"] > 1, first["transaction_date"]).otherwise(F.get("days", F.lit(1))["transaction_date"])
    failed = users.select("user_id", first["transaction_date"].alias("failed_on"), first["first"].alias("first"), again.alias("again")).where(
        ~F.col("first.status").eqNullSafe("success"))
    back_by = lambda days: F.coalesce(F.col("again") <= F.date_add("failed_on", days), F.lit(False))
    message = lambda name, days: F.struct(F.lit(name).alias("message"), F.date_add("failed_on", days).alias("send_date"))
    due = F.when(back_by(CASHBACK_AFTER), F.array(message("reminder", REMINDER_AFTER))).otherwise(
        F.array(message("reminder", REMINDER_AFTER), message("cashback", CASHBACK_AFTER)))
    sent = failed.select("user_id", F.inline(due), "first.transaction_type", "first.amount_inr", back_by(RETURN_WITHIN).alias("returned"))
    return with_scalars(sent, activity.agg(F.max("transaction_date").alias("today"))).where("send_date <= today").drop("today")


def funnel_nudge_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the re-engagement messages under ``out_dir``, in place of those
    of an earlier run, and return them."""
    path = f"{out_dir or run_folder(spark, 'nudges')}/messages"
    messages = nudges(read_table(spark, data_dir, "user_activity"))
    write_table(messages, path)
    return spark.read.schema(messages.schema).parquet(path)


FUNNEL_NUDGE_JOB_SQL = """
WITH r AS (SELECT DISTINCT * FROM user_activity),
o AS (SELECT *, lower(trim(status)) AS outcome, row_number() OVER (PARTITION BY user_id ORDER BY transaction_date,
             transaction_type NULLS FIRST, amount_inr NULLS FIRST, lower(trim(status)) NULLS FIRST) AS n FROM r),
f AS (SELECT a.*, b.transaction_date AS again FROM o a LEFT JOIN o b ON a.user_id = b.user_id AND b.n = 2
      WHERE a.n = 1 AND a.outcome IS DISTINCT FROM 'success'),
m AS (SELECT *, 'reminder' AS message, transaction_date + 1 AS send_date FROM f
      UNION ALL SELECT *, 'cashback', transaction_date + 3 FROM f WHERE again IS NULL OR again > transaction_date + 3)
SELECT user_id, message, CAST(send_date AS DATE) AS send_date, transaction_type, amount_inr,
       coalesce(again <= transaction_date + 30, false) AS returned
FROM m WHERE send_date <= (SELECT max(transaction_date) FROM user_activity)
"""
