"""Anti-money-laundering transaction monitoring.

Inputs are the monitored transactions, the customer risk master (which can
hold conflicting rows per customer) and the alerts raised on transactions
(some pointing at transactions that do not exist, some raised twice).

Lookups follow one rule everywhere: each customer resolves to exactly one
profile chosen by a fixed priority, so enriching a transaction never adds
rows.  Time reports aggregate each fact by its own date and join the
results onto a generated calendar, so empty weeks and months still appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import cents, count_when, half_up_div, pct, sum_money
from bizlens.functions import sqltext as sq
from bizlens.operators.basics import with_scalars
from bizlens.session import run_folder
from bizlens.sources import read_table, write_table

KYC_FLAGS = ["No Profile", "Missing KYC", "Expired KYC", "Pending KYC", "OK"]


def chosen_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per Customer_ID: highest Risk_Rating (High > Medium >
    Low), then KYC_Status Expired > Pending > missing > Complete, then the
    smallest account age and segment.  A partial aggregate, so a customer
    with many rows costs nothing extra."""
    risk = (F.when(F.col("Risk_Rating") == "High", 0).when(F.col("Risk_Rating") == "Medium", 1)
            .when(F.col("Risk_Rating") == "Low", 2).otherwise(3))
    kyc = (F.when(F.col("KYC_Status") == "Expired", 0).when(F.col("KYC_Status") == "Pending", 1)
           .when(F.col("KYC_Status").isNull(), 2).when(F.col("KYC_Status") == "Complete", 3)
           .otherwise(4))
    best = F.min(F.struct(risk.alias("r"), kyc.alias("k"),
                          F.col("Account_Age_Months").alias("a"),
                          F.col("Customer_Segment").alias("s"),
                          F.col("Risk_Rating").alias("Risk_Rating"),
                          F.col("KYC_Status").alias("KYC_Status")))
    return (profiles.groupBy("Customer_ID").agg(best.alias("p"))
            .select("Customer_ID", F.col("p.Risk_Rating").alias("Risk_Rating"),
                    F.col("p.KYC_Status").alias("KYC_Status"),
                    F.col("p.a").alias("Account_Age_Months"),
                    F.col("p.s").alias("Customer_Segment")))


def _profile_cte() -> str:
    return """prof AS (
  SELECT Customer_ID, arg_min(Risk_Rating, k) AS Risk_Rating, arg_min(KYC_Status, k) AS KYC_Status,
         arg_min(Account_Age_Months, k) AS Account_Age_Months, arg_min(Customer_Segment, k) AS Customer_Segment
  FROM (SELECT *, (CASE Risk_Rating WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 WHEN 'Low' THEN 2 ELSE 3 END,
                   CASE WHEN KYC_Status = 'Expired' THEN 0 WHEN KYC_Status = 'Pending' THEN 1
                        WHEN KYC_Status IS NULL THEN 2 WHEN KYC_Status = 'Complete' THEN 3 ELSE 4 END,
                   Account_Age_Months, Customer_Segment) AS k FROM risk_profiles)
  GROUP BY Customer_ID)"""


def consolidate(txns: DataFrame, profiles: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per transaction with the customer's chosen profile (fixed
    defaults when missing), the type of its earliest alert and its alert
    count."""
    prof = chosen_profiles(profiles)
    first = alerts.groupBy("Transaction_ID").agg(
        F.min(F.struct("Alert_Date", "Alert_ID", "Alert_Type")).alias("f"),
        F.count(F.lit(1)).alias("alert_count"))
    j = (txns.join(prof.withColumn("_has", F.lit(True)), "Customer_ID", "left")
         .join(first, "Transaction_ID", "left"))
    has = F.col("_has").isNotNull()
    return j.select(
        "Transaction_ID", "Customer_ID", "Date", "Amount", "Channel",
        F.when(has, F.col("Risk_Rating")).otherwise("Not Found").alias("Risk_Rating"),
        F.coalesce("KYC_Status", F.lit("Missing")).alias("KYC_Status"),
        F.col("Account_Age_Months"),
        F.when(has, F.col("Customer_Segment")).otherwise("Unknown").alias("Customer_Segment"),
        F.coalesce(F.col("f.Alert_Type"), F.lit("No Alert")).alias("first_alert_type"),
        F.coalesce("alert_count", F.lit(0)).alias("alert_count"))


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "aml_transactions"),
            read_table(spark, data_dir, "risk_profiles"),
            read_table(spark, data_dir, "alerts"))


def aml_consolidated_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitored transactions enriched with profile and first alert."""
    return consolidate(*_inputs(spark, data_dir))


AML_CONSOLIDATED_VIEW_SQL = f"""
WITH {_profile_cte()},
fa AS (SELECT Transaction_ID, arg_min(Alert_Type, (Alert_Date, Alert_ID)) AS first_alert_type,
              count(*) AS alert_count FROM alerts GROUP BY Transaction_ID)
SELECT t.Transaction_ID, t.Customer_ID, t.Date, t.Amount, t.Channel,
       CASE WHEN prof.Customer_ID IS NULL THEN 'Not Found' ELSE prof.Risk_Rating END AS Risk_Rating,
       coalesce(prof.KYC_Status, 'Missing') AS KYC_Status, prof.Account_Age_Months,
       CASE WHEN prof.Customer_ID IS NULL THEN 'Unknown' ELSE prof.Customer_Segment END AS Customer_Segment,
       coalesce(fa.first_alert_type, 'No Alert') AS first_alert_type,
       coalesce(fa.alert_count, 0) AS alert_count
FROM aml_transactions t LEFT JOIN prof USING (Customer_ID) LEFT JOIN fa USING (Transaction_ID)
"""


# --------------------------------------------------------------------------
def kyc_flags(txns: DataFrame, profiles: DataFrame) -> DataFrame:
    """Customers with transactions counted by their first KYC flag, all five
    flags present."""
    per_cust = txns.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(cents("Amount")).alias("cents"))
    prof = chosen_profiles(profiles).withColumn("_has", F.lit(True))
    j = per_cust.join(prof, "Customer_ID", "left")
    k = F.col("KYC_Status")
    flag = (F.when(F.col("_has").isNull(), KYC_FLAGS[0]).when(k.isNull(), KYC_FLAGS[1])
            .when(k == "Expired", KYC_FLAGS[2]).when(k == "Pending", KYC_FLAGS[3])
            .otherwise(KYC_FLAGS[4]))
    g = j.groupBy(flag.alias("kyc_flag")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("transactions").alias("transactions"),
        F.sum("cents").alias("cents"))
    spine = txns.sparkSession.createDataFrame([(f,) for f in KYC_FLAGS], "kyc_flag string")
    return spine.join(g, "kyc_flag", "left").select(
        "kyc_flag", F.coalesce("customers", F.lit(0)).alias("customers"),
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
        (F.coalesce("cents", F.lit(0)) / 100.0).alias("amount"))


def aml_kyc_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """KYC flag counts over customers that have transactions."""
    t, p, _ = _inputs(spark, data_dir)
    return kyc_flags(t, p)


AML_KYC_FLAGS_SQL = f"""
WITH {_profile_cte()},
c AS (SELECT Customer_ID, count(*) AS transactions, sum({sq.cents("Amount")}) AS cents
      FROM aml_transactions GROUP BY Customer_ID),
f AS (SELECT CASE WHEN prof.Customer_ID IS NULL THEN 'No Profile' WHEN KYC_Status IS NULL THEN 'Missing KYC'
                  WHEN KYC_Status = 'Expired' THEN 'Expired KYC' WHEN KYC_Status = 'Pending' THEN 'Pending KYC'
                  ELSE 'OK' END AS kyc_flag, transactions, cents
      FROM c LEFT JOIN prof USING (Customer_ID)),
g AS (SELECT kyc_flag, count(*) AS customers, sum(transactions) AS transactions, sum(cents) AS cents FROM f GROUP BY kyc_flag),
s AS (SELECT * FROM (VALUES ('No Profile'), ('Missing KYC'), ('Expired KYC'), ('Pending KYC'), ('OK')) v(kyc_flag))
SELECT s.kyc_flag, coalesce(customers, 0) AS customers, coalesce(transactions, 0)::BIGINT AS transactions,
       coalesce(cents, 0) / 100.0 AS amount
FROM s LEFT JOIN g USING (kyc_flag)
"""


# --------------------------------------------------------------------------
def _alert_measures(prefix: str = "") -> list:
    closed = F.col("Status") == "Closed"
    days = F.col("Resolution_Time_Days")
    return [F.count(F.lit(1)).alias("alerts"),
            count_when(F.col("Alert_Type") == "Structuring").alias("structuring_alerts"),
            count_when(F.col("Alert_Type") == "High Value").alias("high_value_alerts"),
            count_when(F.col("Status") == "Open").alias("open_alerts"),
            count_when(F.col("Status") == "Escalated").alias("escalated_alerts"),
            count_when(closed).alias("closed_alerts"),
            F.sum(F.when(closed, days)).alias("_close_days"),
            F.count(F.when(closed, days)).alias("_close_n"),
            count_when(closed & (days > 7)).alias("breaches")]


def weekly_mis(txns: DataFrame, alerts: DataFrame) -> DataFrame:
    """Seven-day report anchored at the first transaction date; the last week
    ends at the last transaction date."""
    bounds = txns.agg(F.min("Date").alias("anchor"), F.max("Date").alias("last"))
    week = lambda d: (F.floor(F.datediff(d, F.col("anchor")) / 7) + 1).cast("int")
    tx = (with_scalars(txns.select("Date"), bounds)
          .groupBy(week(F.col("Date")).alias("week_no"))
          .agg(F.count(F.lit(1)).alias("transactions")))
    al = (with_scalars(alerts, bounds)
          .filter(F.col("Alert_Date").between(F.col("anchor"), F.col("last")))
          .groupBy(week(F.col("Alert_Date")).alias("week_no")).agg(*_alert_measures()))
    weeks = bounds.select("anchor", "last", F.explode(F.sequence(F.lit(1), week(F.col("last")))).alias("week_no"))
    j = weeks.join(tx, "week_no", "left").join(al, "week_no", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    out = j.select(
        "week_no",
        F.date_add("anchor", (F.col("week_no") - 1) * 7).alias("week_start"),
        F.least(F.date_add("anchor", F.col("week_no") * 7 - 1), F.col("last")).alias("week_end"),
        z("transactions").alias("transactions"), z("alerts").alias("alerts"),
        z("structuring_alerts").alias("structuring_alerts"),
        z("high_value_alerts").alias("high_value_alerts"), z("open_alerts").alias("open_alerts"),
        z("escalated_alerts").alias("escalated_alerts"), z("closed_alerts").alias("closed_alerts"),
        F.coalesce(half_up_div(F.col("_close_days") * 10, F.col("_close_n")) / 10.0,
                   F.lit(0.0)).alias("mean_days_to_close"),
        z("breaches").alias("breaches"),
        F.coalesce(pct("alerts", "transactions", 2), F.lit(0.0)).alias("alert_rate_pct"))
    peak = out.agg(F.max("alerts").alias("_peak"))
    return with_scalars(out, peak).withColumn("is_peak", F.col("alerts") == F.col("_peak")).drop("_peak")


def aml_weekly_mis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly monitoring report."""
    t, _, a = _inputs(spark, data_dir)
    return weekly_mis(t, a)


def _alert_sql(date_col: str) -> str:
    return f"""count(*) AS alerts,
       count(*) FILTER (WHERE Alert_Type = 'Structuring') AS structuring_alerts,
       count(*) FILTER (WHERE Alert_Type = 'High Value') AS high_value_alerts,
       count(*) FILTER (WHERE Status = 'Open') AS open_alerts,
       count(*) FILTER (WHERE Status = 'Escalated') AS escalated_alerts,
       count(*) FILTER (WHERE Status = 'Closed') AS closed_alerts,
       sum(Resolution_Time_Days) FILTER (WHERE Status = 'Closed') AS close_days,
       count(Resolution_Time_Days) FILTER (WHERE Status = 'Closed') AS close_n,
       count(*) FILTER (WHERE Status = 'Closed' AND Resolution_Time_Days > 7) AS breaches"""


AML_WEEKLY_MIS_SQL = f"""
WITH b AS (SELECT min(Date) AS anchor, max(Date) AS last FROM aml_transactions),
tx AS (SELECT CAST(floor((Date - anchor) / 7) + 1 AS INTEGER) AS week_no, count(*) AS transactions
       FROM aml_transactions, b GROUP BY 1),
al AS (SELECT CAST(floor((Alert_Date - anchor) / 7) + 1 AS INTEGER) AS week_no, {_alert_sql("Alert_Date")}
       FROM alerts, b WHERE Alert_Date BETWEEN anchor AND last GROUP BY 1),
w AS (SELECT CAST(range AS INTEGER) AS week_no, anchor, last FROM b, range(1, CAST(floor((last - anchor) / 7) + 2 AS BIGINT))),
o AS (
SELECT w.week_no, CAST(anchor + 7 * (w.week_no - 1) AS DATE) AS week_start,
       least(CAST(anchor + 7 * w.week_no - 1 AS DATE), last) AS week_end,
       coalesce(transactions, 0) AS transactions, coalesce(alerts, 0) AS alerts,
       coalesce(structuring_alerts, 0) AS structuring_alerts, coalesce(high_value_alerts, 0) AS high_value_alerts,
       coalesce(open_alerts, 0) AS open_alerts, coalesce(escalated_alerts, 0) AS escalated_alerts,
       coalesce(closed_alerts, 0) AS closed_alerts,
       coalesce({sq.half_up_div("close_days * 10", "close_n")} / 10.0, 0) AS mean_days_to_close,
       coalesce(breaches, 0) AS breaches,
       coalesce({sq.pct("alerts", "transactions", 2)}, 0) AS alert_rate_pct
FROM w LEFT JOIN tx USING (week_no) LEFT JOIN al USING (week_no))
SELECT *, alerts = max(alerts) OVER () AS is_peak FROM o
"""


# --------------------------------------------------------------------------
def _mom(cur: str, prev: str) -> F.Column:
    return (F.when(F.col(prev).isNull(), F.lit(None).cast("double"))
            .when(F.col(prev) == 0, F.lit(0.0))
            .otherwise(half_up_div((F.col(cur) - F.col(prev)) * 1000, F.col(prev)) / 10.0))


def monthly_mis(txns: DataFrame, alerts: DataFrame) -> DataFrame:
    """Monthly transactions, alerts and breaches over the transaction months,
    with month-on-month change (NULL first, 0 after a zero month)."""
    bounds = txns.agg(F.trunc(F.min("Date"), "month").alias("lo"),
                      F.trunc(F.max("Date"), "month").alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    tx = txns.groupBy(F.trunc("Date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("transactions"))
    al = alerts.groupBy(F.trunc("Alert_Date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("alerts"),
        count_when((F.col("Status") == "Closed") & (F.col("Resolution_Time_Days") > 7)).alias("breaches"))
    m = months.join(tx, "month_start", "left").join(al, "month_start", "left").select(
        "month_start", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                         for c in ("transactions", "alerts", "breaches")])
    prev = m.select(F.add_months("month_start", 1).alias("month_start"),
                    F.col("alerts").alias("p_alerts"), F.col("breaches").alias("p_breaches"))
    return m.join(prev, "month_start", "left").select(
        "month_start", "transactions", "alerts", "breaches",
        F.coalesce(pct("alerts", "transactions", 2), F.lit(0.0)).alias("alert_rate_pct"),
        _mom("alerts", "p_alerts").alias("alerts_mom_pct"),
        _mom("breaches", "p_breaches").alias("breaches_mom_pct"))


def aml_monthly_mis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly monitoring report."""
    t, _, a = _inputs(spark, data_dir)
    return monthly_mis(t, a)


def _sql_mom(cur: str, prev: str) -> str:
    return (f"CASE WHEN {prev} IS NULL THEN NULL WHEN {prev} = 0 THEN 0.0 "
            f"ELSE {sq.half_up_div(f'({cur} - {prev}) * 1000', prev)} / 10.0 END")


AML_MONTHLY_MIS_SQL = f"""
WITH b AS (SELECT date_trunc('month', min(Date)) AS lo, date_trunc('month', max(Date)) AS hi FROM aml_transactions),
ms AS (SELECT CAST(generate_series AS DATE) AS month_start FROM b, generate_series(lo, hi, INTERVAL 1 MONTH)),
tx AS (SELECT CAST(date_trunc('month', Date) AS DATE) AS month_start, count(*) AS transactions FROM aml_transactions GROUP BY 1),
al AS (SELECT CAST(date_trunc('month', Alert_Date) AS DATE) AS month_start, count(*) AS alerts,
              count(*) FILTER (WHERE Status = 'Closed' AND Resolution_Time_Days > 7) AS breaches FROM alerts GROUP BY 1),
m AS (SELECT month_start, coalesce(transactions, 0) AS transactions, coalesce(alerts, 0) AS alerts,
             coalesce(breaches, 0) AS breaches FROM ms LEFT JOIN tx USING (month_start) LEFT JOIN al USING (month_start))
SELECT m.month_start, m.transactions, m.alerts, m.breaches,
       coalesce({sq.pct("m.alerts", "m.transactions", 2)}, 0) AS alert_rate_pct,
       {_sql_mom("m.alerts", "p.alerts")} AS alerts_mom_pct,
       {_sql_mom("m.breaches", "p.breaches")} AS breaches_mom_pct
FROM m LEFT JOIN m p ON p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
"""


# --------------------------------------------------------------------------
def alert_scorecard(alerts: DataFrame) -> DataFrame:
    """Alert counts by month and type, with all-type rows per month and
    totals over all months for each type and for all types."""
    m = F.trunc("Alert_Date", "month")
    none = F.lit(None).cast("date")
    cells = F.array(
        F.struct(m.alias("month_start"), F.col("Alert_Type").alias("alert_type")),
        F.struct(m.alias("month_start"), F.lit("All").alias("alert_type")),
        F.struct(none.alias("month_start"), F.col("Alert_Type").alias("alert_type")),
        F.struct(none.alias("month_start"), F.lit("All").alias("alert_type")))
    closed = F.col("Status") == "Closed"
    return (alerts.select(F.inline(cells), "Status", "Resolution_Time_Days")
            .groupBy("month_start", "alert_type")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 count_when(F.col("Status") == "Open").alias("open_alerts"),
                 count_when(F.col("Status") == "Escalated").alias("escalated_alerts"),
                 count_when(closed).alias("closed_alerts"),
                 count_when(closed & (F.col("Resolution_Time_Days") > 7)).alias("breached"))
            .withColumn("closed_pct", pct("closed_alerts", "alerts", 1)))


def aml_alert_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert scorecard by month and type."""
    return alert_scorecard(read_table(spark, data_dir, "alerts"))


AML_ALERT_SCORECARD_SQL = f"""
WITH c AS (
  SELECT CAST(date_trunc('month', Alert_Date) AS DATE) AS month_start, Alert_Type AS alert_type, Status, Resolution_Time_Days FROM alerts
  UNION ALL SELECT CAST(date_trunc('month', Alert_Date) AS DATE), 'All', Status, Resolution_Time_Days FROM alerts
  UNION ALL SELECT NULL, Alert_Type, Status, Resolution_Time_Days FROM alerts
  UNION ALL SELECT NULL, 'All', Status, Resolution_Time_Days FROM alerts)
SELECT month_start, alert_type, count(*) AS alerts,
       count(*) FILTER (WHERE Status = 'Open') AS open_alerts,
       count(*) FILTER (WHERE Status = 'Escalated') AS escalated_alerts,
       count(*) FILTER (WHERE Status = 'Closed') AS closed_alerts,
       count(*) FILTER (WHERE Status = 'Closed' AND Resolution_Time_Days > 7) AS breached,
       {sq.pct("count(*) FILTER (WHERE Status = 'Closed')", "count(*)", 1)} AS closed_pct
FROM c GROUP BY month_start, alert_type
"""


# --------------------------------------------------------------------------
def detect_structuring(txns: DataFrame, lo: float = 9000, hi: float = 10000, days: int = 7,
                       min_count: int = 4, channels=("Cash", "Wire")) -> DataFrame:
    """Customers with ``min_count`` or more cash or wire amounts in
    [lo, hi) within ``days`` days.

    Qualifying rows are first reduced to (customer, day) counts.  Each day
    is then fanned out to the ``days`` window starts that contain it and
    summed per (customer, start): a distributed aggregate with no
    per-customer window, so one very active customer cannot stall a task.
    """
    return structuring_from_daily(qualifying_daily(txns, lo, hi, channels), days, min_count)


def qualifying_daily(txns: DataFrame, lo: float = 9000, hi: float = 10000,
                     channels=("Cash", "Wire")) -> DataFrame:
    """Qualifying rows reduced to (Customer_ID, Date): count ``n`` and
    amount in cents ``c``."""
    q = txns.filter(F.col("Channel").isin(*channels) & (F.col("Amount") >= lo) & (F.col("Amount") < hi))
    return q.groupBy("Customer_ID", "Date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents("Amount")).alias("c"))


def structuring_from_daily(daily: DataFrame, days: int = 7, min_count: int = 4) -> DataFrame:
    """Detections from per-(customer, day) qualifying counts and cents."""
    spread = (daily.select("Customer_ID", "n", "c",
                           F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"),
                           F.col("Date").alias("d"))
              .select("Customer_ID", "n", "c", F.date_sub("d", F.col("k")).alias("Date")))
    windows = (spread.groupBy("Customer_ID", "Date")
               .agg(F.sum("n").alias("wn"), F.sum("c").alias("wc"))
               .join(daily.select("Customer_ID", "Date"), ["Customer_ID", "Date"], "left_semi")
               .filter(F.col("wn") >= min_count))
    first = windows.groupBy("Customer_ID").agg(F.min(F.struct("Date", "wn", "wc")).alias("w"))
    totals = daily.groupBy("Customer_ID").agg(F.sum("n").alias("total_qualifying"))
    return first.join(totals, "Customer_ID").select(
        "Customer_ID", F.col("w.Date").alias("window_start"),
        F.col("w.wn").cast("long").alias("txns_in_window"),
        (F.col("w.wc") / 100.0).alias("amount_in_window"),
        F.col("total_qualifying").cast("long"))


def aml_structuring_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers splitting cash or wire amounts just under the 10,000
    reporting threshold."""
    return detect_structuring(read_table(spark, data_dir, "aml_transactions"))


AML_STRUCTURING_DETECTION_SQL = f"""
WITH q AS (SELECT * FROM aml_transactions WHERE Channel IN ('Cash', 'Wire') AND Amount >= 9000 AND Amount < 10000),
w AS (SELECT a.Customer_ID, a.Date AS ws, count(*) AS n, sum({sq.cents("b.Amount")}) AS c
      FROM (SELECT DISTINCT Customer_ID, Date FROM q) a JOIN q b
        ON a.Customer_ID = b.Customer_ID AND b.Date BETWEEN a.Date AND a.Date + 6
      GROUP BY a.Customer_ID, a.Date HAVING count(*) >= 4),
f AS (SELECT Customer_ID, arg_min(ws, ws) AS window_start, arg_min(n, ws) AS n, arg_min(c, ws) AS c FROM w GROUP BY Customer_ID)
SELECT f.Customer_ID, window_start, n AS txns_in_window, c / 100.0 AS amount_in_window,
       (SELECT count(*) FROM q WHERE q.Customer_ID = f.Customer_ID) AS total_qualifying
FROM f
"""


# --------------------------------------------------------------------------
def orphan_alerts(alerts: DataFrame, txns: DataFrame) -> DataFrame:
    """Alerts whose transaction does not exist."""
    return (alerts.join(txns.select("Transaction_ID"), "Transaction_ID", "left_anti")
            .select("Alert_ID", "Transaction_ID", "Alert_Type", "Alert_Date", "Status"))


def aml_orphan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts pointing at transactions that are not monitored."""
    t, _, a = _inputs(spark, data_dir)
    return orphan_alerts(a, t)


AML_ORPHAN_ALERTS_SQL = """
SELECT Alert_ID, Transaction_ID, Alert_Type, Alert_Date, Status FROM alerts a
WHERE NOT EXISTS (SELECT 1 FROM aml_transactions t WHERE t.Transaction_ID = a.Transaction_ID)
"""


DUPLICATE_KEYS = ["Transaction_ID", "Alert_Type", "Alert_Date", "Status", "Resolution_Time_Days"]


def duplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts raised again under a new id with every other field equal
    (NULLs equal): the smallest Alert_ID is kept, the others are listed."""
    kept = (alerts.groupBy(*DUPLICATE_KEYS)
            .agg(F.min("Alert_ID").alias("kept_alert_id"), F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= 2))
    a, k = alerts.alias("a"), kept.alias("k")
    cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"k.{c}")) for c in DUPLICATE_KEYS]
    return (a.join(k, cond).filter(F.col("a.Alert_ID") != F.col("k.kept_alert_id"))
            .select(F.col("a.Alert_ID"), F.col("k.kept_alert_id"), F.col("a.Transaction_ID")))


def aml_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of alerts raised twice."""
    return duplicate_alerts(read_table(spark, data_dir, "alerts"))


AML_DUPLICATE_ALERTS_SQL = """
WITH k AS (SELECT Transaction_ID, Alert_Type, Alert_Date, Status, Resolution_Time_Days, min(Alert_ID) AS kept_alert_id
           FROM alerts GROUP BY ALL HAVING count(*) >= 2)
SELECT a.Alert_ID, k.kept_alert_id, a.Transaction_ID
FROM alerts a JOIN k ON a.Transaction_ID IS NOT DISTINCT FROM k.Transaction_ID
  AND a.Alert_Type IS NOT DISTINCT FROM k.Alert_Type AND a.Alert_Date IS NOT DISTINCT FROM k.Alert_Date
  AND a.Status IS NOT DISTINCT FROM k.Status AND a.Resolution_Time_Days IS NOT DISTINCT FROM k.Resolution_Time_Days
WHERE a.Alert_ID <> k.kept_alert_id
"""


# --------------------------------------------------------------------------
def monitoring_kpis(txns: DataFrame, profiles: DataFrame, alerts: DataFrame) -> DataFrame:
    """Headline figures in one row."""
    t = txns.agg(F.count(F.lit(1)).alias("total_transactions"),
                 sum_money("Amount").alias("total_amount"))
    a = alerts.agg(F.count(F.lit(1)).alias("total_alerts"),
                   count_when(F.col("Status").isin("Open", "Escalated")).alias("open_or_escalated"),
                   count_when(F.col("Alert_Type") == "Structuring").alias("structuring_alerts"))
    high = (txns.select("Customer_ID").distinct()
            .join(chosen_profiles(profiles).filter(F.col("Risk_Rating") == "High"), "Customer_ID")
            .agg(F.count(F.lit(1)).alias("high_risk_customers")))
    alerted = (alerts.select("Transaction_ID").distinct()
               .join(txns.select("Transaction_ID"), "Transaction_ID", "left_semi")
               .agg(F.count(F.lit(1)).alias("alerted_transactions")))
    one = t.crossJoin(a).crossJoin(high).crossJoin(alerted)
    return one.select("total_transactions", F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
                      "total_alerts", "open_or_escalated", "structuring_alerts",
                      "high_risk_customers", "alerted_transactions",
                      pct("alerted_transactions", "total_transactions", 2).alias("alert_rate_pct"))


def aml_monitoring_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline monitoring figures."""
    return monitoring_kpis(*_inputs(spark, data_dir))


AML_MONITORING_KPIS_SQL = f"""
WITH {_profile_cte()},
t AS (SELECT count(*) AS total_transactions, coalesce({sq.sum_money("Amount")}, 0) AS total_amount FROM aml_transactions),
a AS (SELECT count(*) AS total_alerts, count(*) FILTER (WHERE Status IN ('Open', 'Escalated')) AS open_or_escalated,
             count(*) FILTER (WHERE Alert_Type = 'Structuring') AS structuring_alerts FROM alerts),
h AS (SELECT count(*) AS high_risk_customers FROM (SELECT DISTINCT Customer_ID FROM aml_transactions) c
      JOIN prof USING (Customer_ID) WHERE Risk_Rating = 'High'),
x AS (SELECT count(DISTINCT Transaction_ID) AS alerted_transactions FROM alerts
      WHERE Transaction_ID IN (SELECT Transaction_ID FROM aml_transactions))
SELECT total_transactions, total_amount, total_alerts, open_or_escalated, structuring_alerts,
       high_risk_customers, alerted_transactions,
       {sq.pct("alerted_transactions", "total_transactions", 2)} AS alert_rate_pct
FROM t, a, h, x
"""


# --------------------------------------------------------------------------
def structuring_with_context(txns: DataFrame, profiles: DataFrame, alerts: DataFrame,
                             flagged: DataFrame | None = None, days: int = 7) -> DataFrame:
    """Structuring detections with the customer's chosen risk rating and KYC
    status, and whether any of the customer's transactions inside the
    detected window carries a 'Structuring' alert."""
    flagged = flagged if flagged is not None else detect_structuring(txns, days=days)
    prof = chosen_profiles(profiles).withColumn("_has", F.lit(True))
    struct_txn = (alerts.filter(F.col("Alert_Type") == "Structuring").select("Transaction_ID").distinct()
                  .join(txns.select("Transaction_ID", "Customer_ID", "Date"), "Transaction_ID"))
    hit = (struct_txn.join(flagged.select("Customer_ID", "window_start"), "Customer_ID")
           .filter(F.col("Date").between(F.col("window_start"), F.date_add("window_start", days - 1)))
           .select("Customer_ID").distinct().withColumn("has_structuring_alert", F.lit(True)))
    return (flagged.join(prof, "Customer_ID", "left").join(hit, "Customer_ID", "left").select(
        "Customer_ID", "window_start", "txns_in_window", "amount_in_window",
        F.when(F.col("_has").isNotNull(), F.col("Risk_Rating")).otherwise("Not Found").alias("Risk_Rating"),
        F.coalesce("KYC_Status", F.lit("Missing")).alias("KYC_Status"),
        F.coalesce("has_structuring_alert", F.lit(False)).alias("has_structuring_alert")))


def aml_monitoring_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly compliance run.

    Reads the three inputs with declared schemas, publishes the consolidated
    view, the weekly, monthly and KPI sheets, and the orphan and duplicate
    alert exception tables, each overwritten on rerun.  Returns the
    structuring detections with risk context."""
    out = out_dir or run_folder(spark, "aml-report")
    t, p, a = _inputs(spark, data_dir)
    write_table(consolidate(t, p, a), f"{out}/consolidated_view")
    write_table(weekly_mis(t, a), f"{out}/weekly_mis")
    write_table(monthly_mis(t, a), f"{out}/monthly_mis")
    write_table(monitoring_kpis(t, p, a), f"{out}/kpis")
    write_table(orphan_alerts(a, t), f"{out}/orphan_alerts")
    write_table(duplicate_alerts(a), f"{out}/duplicate_alerts")
    write_table(structuring_with_context(t, p, a), f"{out}/structuring")
    return spark.read.parquet(f"{out}/structuring")


AML_MONITORING_REPORT_JOB_SQL = f"""
WITH {_profile_cte()},
q AS (SELECT * FROM aml_transactions WHERE Channel IN ('Cash', 'Wire') AND Amount >= 9000 AND Amount < 10000),
w AS (SELECT a.Customer_ID, a.Date AS ws, count(*) AS n, sum({sq.cents("b.Amount")}) AS c
      FROM (SELECT DISTINCT Customer_ID, Date FROM q) a JOIN q b
        ON a.Customer_ID = b.Customer_ID AND b.Date BETWEEN a.Date AND a.Date + 6
      GROUP BY a.Customer_ID, a.Date HAVING count(*) >= 4),
f AS (SELECT Customer_ID, min(ws) AS window_start, arg_min(n, ws) AS n, arg_min(c, ws) AS c FROM w GROUP BY Customer_ID)
SELECT f.Customer_ID, window_start, n AS txns_in_window, c / 100.0 AS amount_in_window,
       CASE WHEN prof.Customer_ID IS NULL THEN 'Not Found' ELSE prof.Risk_Rating END AS Risk_Rating,
       coalesce(prof.KYC_Status, 'Missing') AS KYC_Status,
       EXISTS (SELECT 1 FROM aml_transactions t JOIN alerts al ON al.Transaction_ID = t.Transaction_ID
               WHERE al.Alert_Type = 'Structuring' AND t.Customer_ID = f.Customer_ID
                 AND t.Date BETWEEN f.window_start AND f.window_start + 6) AS has_structuring_alert
FROM f LEFT JOIN prof USING (Customer_ID)
"""


# --------------------------------------------------------------------------
# age bands of open work, in days since the alert was raised
AGE_BANDS = [(0, "0-7"), (8, "8-14"), (15, "15-30"), (31, "31+")]


def alert_aging(alerts: DataFrame, as_of=None) -> DataFrame:
    """Open and escalated alerts by age band and type, with all-type rows:
    the backlog behind the breach counts.  Age is counted in days from the
    alert date to ``as_of`` (default: the latest alert date)."""
    ref = (alerts.agg(F.max("Alert_Date").alias("_asof")) if as_of is None
           else alerts.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("_asof")))
    pending = alerts.filter(F.col("Status").isin("Open", "Escalated"))
    age = F.datediff(F.col("_asof"), F.col("Alert_Date"))
    band = F.lit(AGE_BANDS[0][1])
    order = F.lit(1)
    for i, (lo, label) in enumerate(AGE_BANDS[1:], start=2):
        band = F.when(age >= lo, F.lit(label)).otherwise(band)
        order = F.when(age >= lo, F.lit(i)).otherwise(order)
    j = with_scalars(pending, ref).select(band.alias("age_band"), order.alias("band_order"), "Alert_Type",
                                          "Status")
    cells = F.array(F.struct(F.col("Alert_Type").alias("alert_type")), F.struct(F.lit("All").alias("alert_type")))
    return (j.select("age_band", "band_order", F.inline(cells), "Status")
            .groupBy("age_band", "band_order", "alert_type")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 count_when(F.col("Status") == "Open").alias("open_alerts"),
                 count_when(F.col("Status") == "Escalated").alias("escalated_alerts")))


def aml_alert_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog of open and escalated alerts by age."""
    return alert_aging(read_table(spark, data_dir, "alerts"))


AML_ALERT_AGING_SQL = """
WITH r AS (SELECT max(Alert_Date) AS ref_date FROM alerts),
p AS (SELECT Alert_Type, Status, ref_date - Alert_Date AS age FROM alerts, r WHERE Status IN ('Open', 'Escalated')),
b AS (SELECT CASE WHEN age >= 31 THEN '31+' WHEN age >= 15 THEN '15-30' WHEN age >= 8 THEN '8-14' ELSE '0-7' END AS age_band,
             CASE WHEN age >= 31 THEN 4 WHEN age >= 15 THEN 3 WHEN age >= 8 THEN 2 ELSE 1 END AS band_order,
             Alert_Type, Status FROM p),
u AS (SELECT age_band, band_order, Alert_Type AS alert_type, Status FROM b
      UNION ALL SELECT age_band, band_order, 'All', Status FROM b)
SELECT age_band, CAST(band_order AS INTEGER) AS band_order, alert_type, count(*) AS alerts,
       count(*) FILTER (WHERE Status = 'Open') AS open_alerts,
       count(*) FILTER (WHERE Status = 'Escalated') AS escalated_alerts
FROM u GROUP BY ALL
"""
