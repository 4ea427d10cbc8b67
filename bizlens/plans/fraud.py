"""Payment fraud analytics over instant-payment attempts.

The payments table is delivered with re-sent copies (rows sharing a
``transaction_id`` are identical), late rows and inconsistently spelled
statuses.  Every analysis first keeps one row per transaction, carrying
only the columns it reads, and then aggregates in a single pass: a
partial aggregate per task, one shuffle on the (small) group key.

Each query takes ``(spark, data_dir)``; the SQL constants beside them state
the same results for DuckDB over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import count_when, mean_money, norm_upper, pct, rnd, sum_money
from bizlens.functions import sqltext as sq
from bizlens.operators.basics import distinct_by, int_spine, with_scalars
from bizlens.operators.sequence import with_next_row
from bizlens.session import find_paths, run_folder
from bizlens.sources import SCHEMAS, read_table, table_path, write_table

SEGMENT_DIMENSIONS = ["time_of_day", "transaction_type", "upi_app", "device_type"]


def payments_once(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """One row per transaction_id with the listed columns."""
    return distinct_by(read_table(spark, data_dir, "payments"), "transaction_id", cols)


def _by_dimension(df: DataFrame, dims: list[tuple[str, F.Column]], keep: list[str]) -> DataFrame:
    """Fan every row out to one (dimension, segment) per entry of ``dims``;
    the following aggregate combines them map-side, so this costs one
    shuffle for all dimensions together."""
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"),
                               seg.cast("string").alias("segment"))
                      for name, seg in dims])
    return df.select(F.inline(pairs), *keep)


# --------------------------------------------------------------------------
def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count, rate, mean amounts and risk rank, overall and per value
    of time of day, transaction type, app and device."""
    p = payments_once(spark, data_dir, SEGMENT_DIMENSIONS + ["amount", "is_fraud"])
    dims = [("overall", F.lit("ALL"))] + [(d, F.col(d)) for d in SEGMENT_DIMENSIONS]
    fraud = F.col("is_fraud") == 1
    g = (_by_dimension(p, dims, ["amount", "is_fraud"])
         .groupBy("dimension", "segment")
         .agg(F.count(F.lit(1)).alias("txns"),
              F.sum("is_fraud").cast("long").alias("frauds"),
              mean_money("amount").alias("avg_amount"),
              mean_money("amount", cond=fraud).alias("avg_fraud_amount"),
              sum_money("amount", fraud).alias("fraud_amount")))
    rate = F.col("frauds") / F.col("txns")
    w = Window.partitionBy("dimension").orderBy(rate.desc())
    return g.select(
        "dimension", "segment", "txns", "frauds",
        pct("frauds", "txns", 3).alias("fraud_rate_pct"),
        "avg_amount", "avg_fraud_amount",
        F.coalesce("fraud_amount", F.lit(0.0)).alias("total_fraud_amount"),
        F.rank().over(w).alias("risk_rank"))


FRAUD_RATE_BY_SEGMENT_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments),
d AS (
  SELECT 'overall' AS dimension, 'ALL' AS segment, amount, is_fraud FROM p
  UNION ALL SELECT 'time_of_day', time_of_day, amount, is_fraud FROM p
  UNION ALL SELECT 'transaction_type', transaction_type, amount, is_fraud FROM p
  UNION ALL SELECT 'upi_app', upi_app, amount, is_fraud FROM p
  UNION ALL SELECT 'device_type', device_type, amount, is_fraud FROM p),
g AS (
  SELECT dimension, segment, count(*) AS txns, sum(is_fraud)::BIGINT AS frauds,
         {sq.mean_money("amount")} AS avg_amount,
         {sq.mean_money("amount", cond="is_fraud = 1")} AS avg_fraud_amount,
         {sq.sum_money("amount", "is_fraud = 1")} AS fraud_amount
  FROM d GROUP BY dimension, segment)
SELECT dimension, segment, txns, frauds,
       {sq.pct("frauds", "txns", 3)} AS fraud_rate_pct,
       avg_amount, avg_fraud_amount,
       coalesce(fraud_amount, 0) AS total_fraud_amount,
       CAST(rank() OVER (PARTITION BY dimension ORDER BY frauds * 1.0 / txns DESC) AS INTEGER) AS risk_rank
FROM g
"""


# --------------------------------------------------------------------------
def fraud_new_receiver_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate to new against known receivers, with relative risk and odds
    ratio against the lowest-rate group."""
    p = payments_once(spark, data_dir, ["is_new_receiver", "is_fraud"])
    g = (p.groupBy("is_new_receiver")
         .agg(F.count(F.lit(1)).alias("total"),
              F.sum("is_fraud").cast("long").alias("fraud_count"))
         .withColumn("fraud_rate_pct", pct("fraud_count", "total", 3)))
    base = g.agg(F.min("fraud_rate_pct").alias("base"))
    odds = lambda r: F.try_divide(r, F.lit(100.0) - r)
    return (with_scalars(g, base).select(
        F.when(F.col("is_new_receiver") == 1, "New Receiver")
         .when(F.col("is_new_receiver") == 0, "Known Receiver").alias("receiver_type"),
        "total", "fraud_count", "fraud_rate_pct",
        rnd(F.try_divide(F.col("fraud_rate_pct"), F.col("base")), 2).alias("relative_risk"),
        rnd(F.try_divide(odds(F.col("fraud_rate_pct")), odds(F.col("base"))), 2).alias("odds_ratio")))


FRAUD_NEW_RECEIVER_ODDS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments),
g AS (SELECT is_new_receiver, count(*) AS total, sum(is_fraud)::BIGINT AS fraud_count,
             {sq.pct("sum(is_fraud)", "count(*)", 3)} AS fraud_rate_pct
      FROM p GROUP BY is_new_receiver),
b AS (SELECT min(fraud_rate_pct) AS base FROM g)
SELECT CASE is_new_receiver WHEN 1 THEN 'New Receiver' WHEN 0 THEN 'Known Receiver' END AS receiver_type,
       total, fraud_count, fraud_rate_pct,
       round(fraud_rate_pct / nullif(base, 0), 2) AS relative_risk,
       round((fraud_rate_pct / nullif(100 - fraud_rate_pct, 0))
             / nullif(base / nullif(100 - base, 0), 0), 2) AS odds_ratio
FROM g, b
"""


# --------------------------------------------------------------------------
def amount_band(amount: F.Column) -> F.Column:
    """Eleven ordered, half-open amount bands; exact 4,999 and 9,999 first so
    amounts just under the 5,000 and 10,000 limits are isolated."""
    a = amount
    return (F.when(a == 4999, 1).when(a == 9999, 2)
            .when((a >= 4900) & (a < 4999), 3).when((a >= 5001) & (a < 5101), 4)
            .when((a >= 9900) & (a < 9999), 5).when((a >= 10001) & (a < 10101), 6)
            .when(a < 500, 7).when((a >= 500) & (a < 2001), 8)
            .when((a >= 2001) & (a < 10001), 9).when((a >= 10001) & (a < 25001), 10)
            .otherwise(11))


def fraud_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate in the eleven amount bands."""
    p = payments_once(spark, data_dir, ["amount", "is_fraud"])
    return (p.groupBy(amount_band(F.col("amount")).alias("band_no"))
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.sum("is_fraud").cast("long").alias("frauds"),
                 mean_money("amount").alias("avg_amount"))
            .select(F.col("band_no").cast("int"), "txns", "frauds",
                    pct("frauds", "txns", 3).alias("fraud_rate_pct"), "avg_amount"))


FRAUD_AMOUNT_BANDS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments),
b AS (SELECT CASE WHEN amount = 4999 THEN 1 WHEN amount = 9999 THEN 2
                  WHEN amount >= 4900 AND amount < 4999 THEN 3
                  WHEN amount >= 5001 AND amount < 5101 THEN 4
                  WHEN amount >= 9900 AND amount < 9999 THEN 5
                  WHEN amount >= 10001 AND amount < 10101 THEN 6
                  WHEN amount < 500 THEN 7
                  WHEN amount >= 500 AND amount < 2001 THEN 8
                  WHEN amount >= 2001 AND amount < 10001 THEN 9
                  WHEN amount >= 10001 AND amount < 25001 THEN 10
                  ELSE 11 END AS band_no, amount, is_fraud FROM p)
SELECT CAST(band_no AS INTEGER) AS band_no, count(*) AS txns, sum(is_fraud)::BIGINT AS frauds,
       {sq.pct("sum(is_fraud)", "count(*)", 3)} AS fraud_rate_pct,
       {sq.mean_money("amount")} AS avg_amount
FROM b GROUP BY band_no
"""


# --------------------------------------------------------------------------
def fraud_amount_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of amounts with fraud counts per bin,
    zero-filled to exactly ``bins`` rows."""
    p = payments_once(spark, data_dir, ["amount", "is_fraud"])
    stats = p.agg(F.min("amount").alias("lo"), F.max("amount").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    raw = F.floor((F.col("amount") - F.col("lo")) / width) + 1
    bin_no = (F.when(F.col("hi") == F.col("lo"), 1)
              .when(F.col("amount") == F.col("hi"), bins)
              .otherwise(F.least(raw, F.lit(bins)))).cast("int")
    counts = (with_scalars(p, stats).groupBy(bin_no.alias("bin_no"))
              .agg(F.count(F.lit(1)).alias("txns"),
                   F.sum("is_fraud").cast("long").alias("frauds")))
    spine = with_scalars(int_spine(spark, 1, bins, "bin_no"), stats)
    return (spine.join(counts, "bin_no", "left").select(
        "bin_no",
        (F.col("lo") + (F.col("bin_no") - 1) * width).alias("bin_lo"),
        (F.col("lo") + F.col("bin_no") * width).alias("bin_hi"),
        F.coalesce("txns", F.lit(0)).alias("txns"),
        F.coalesce("frauds", F.lit(0)).cast("long").alias("frauds"),
        pct("frauds", "txns", 3).alias("fraud_rate_pct")))


FRAUD_AMOUNT_HISTOGRAM_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments),
s AS (SELECT min(amount) AS lo, max(amount) AS hi FROM p),
b AS (SELECT CAST(CASE WHEN hi = lo THEN 1 WHEN amount = hi THEN 20
                  ELSE least(floor((amount - lo) / ((hi - lo) / 20.0)) + 1, 20) END AS INTEGER) AS bin_no,
             is_fraud FROM p, s),
c AS (SELECT bin_no, count(*) AS txns, sum(is_fraud)::BIGINT AS frauds FROM b GROUP BY bin_no),
spine AS (SELECT CAST(range AS INTEGER) AS bin_no FROM range(1, 21))
SELECT spine.bin_no, lo + (spine.bin_no - 1) * ((hi - lo) / 20.0) AS bin_lo,
       lo + spine.bin_no * ((hi - lo) / 20.0) AS bin_hi,
       coalesce(txns, 0) AS txns, coalesce(frauds, 0)::BIGINT AS frauds,
       {sq.pct("frauds", "txns", 3)} AS fraud_rate_pct
FROM spine CROSS JOIN s LEFT JOIN c ON spine.bin_no = c.bin_no
"""


# --------------------------------------------------------------------------
def fraud_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fraud rate beside the previous calendar month's rate and the
    relative month-on-month change."""
    p = payments_once(spark, data_dir, ["timestamp", "is_fraud"])
    m = (p.groupBy(F.trunc(F.to_date("timestamp"), "month").alias("txn_month"))
         .agg(F.count(F.lit(1)).alias("txns"),
              F.sum("is_fraud").cast("long").alias("frauds"))
         .withColumn("rate", F.col("frauds") / F.col("txns")))
    prev = m.select(F.add_months("txn_month", 1).alias("txn_month"),
                    F.col("rate").alias("prev_month_rate"))
    return (m.join(prev, "txn_month", "left").select(
        "txn_month", "txns", "frauds", pct("frauds", "txns", 3).alias("fraud_rate_pct"),
        "prev_month_rate",
        rnd(F.try_divide(F.col("rate") - F.col("prev_month_rate"),
                         F.col("prev_month_rate")) * 100, 2).alias("mom_change_pct")))


FRAUD_MONTHLY_TREND_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments),
m AS (SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS txn_month, count(*) AS txns,
             sum(is_fraud)::BIGINT AS frauds, sum(is_fraud) * 1.0 / count(*) AS rate
      FROM p GROUP BY 1)
SELECT m.txn_month, m.txns, m.frauds, {sq.pct("m.frauds", "m.txns", 3)} AS fraud_rate_pct,
       q.rate AS prev_month_rate,
       round((m.rate - q.rate) / nullif(q.rate, 0) * 100, 2) AS mom_change_pct
FROM m LEFT JOIN m q ON q.txn_month = CAST(m.txn_month - INTERVAL 1 MONTH AS DATE)
"""


# --------------------------------------------------------------------------
def fraud_risky_corridors(spark: SparkSession, data_dir: str, min_n: int = 20,
                          k: int = 20) -> DataFrame:
    """The ``k`` riskiest cross-city sender-to-receiver corridors among those
    with at least ``min_n`` transactions (a top-k report)."""
    p = payments_once(spark, data_dir, ["sender_city", "receiver_city", "amount", "is_fraud"])
    fraud = F.col("is_fraud") == 1
    g = (p.filter(F.col("sender_city") != F.col("receiver_city"))
         .groupBy("sender_city", "receiver_city")
         .agg(F.count(F.lit(1)).alias("txns"),
              F.sum("is_fraud").cast("long").alias("frauds"),
              mean_money("amount", cond=fraud).alias("avg_fraud_amount"))
         .filter(F.col("txns") >= min_n))
    rate = F.col("frauds") / F.col("txns")
    return (g.orderBy(rate.desc(), F.col("txns").desc(), "sender_city", "receiver_city")
            .limit(k)
            .select("sender_city", "receiver_city", "txns", "frauds",
                    pct("frauds", "txns", 3).alias("fraud_rate_pct"), "avg_fraud_amount"))


FRAUD_RISKY_CORRIDORS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments),
g AS (SELECT sender_city, receiver_city, count(*) AS txns, sum(is_fraud)::BIGINT AS frauds,
             {sq.mean_money("amount", cond="is_fraud = 1")} AS avg_fraud_amount
      FROM p WHERE sender_city <> receiver_city
      GROUP BY sender_city, receiver_city HAVING count(*) >= 20)
SELECT sender_city, receiver_city, txns, frauds,
       {sq.pct("frauds", "txns", 3)} AS fraud_rate_pct, avg_fraud_amount
FROM g ORDER BY frauds * 1.0 / txns DESC, txns DESC, sender_city, receiver_city LIMIT 20
"""


# --------------------------------------------------------------------------
def fraud_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, mean and total amounts by fraud type and transaction type,
    with a subtotal per fraud type and a grand total, flagged so subtotal
    rows are never confused with real NULLs."""
    p = payments_once(spark, data_dir, ["fraud_type", "transaction_type", "amount", "is_fraud"])
    kept = (p.filter((F.col("is_fraud") == 1) | F.col("fraud_type").isNull())
            .withColumn("fraud_category", F.coalesce("fraud_type", F.lit("NOT FRAUD"))))
    g = (kept.rollup("fraud_category", "transaction_type")
         .agg(F.count(F.lit(1)).alias("cnt"), mean_money("amount").alias("avg_amount"),
              sum_money("amount").alias("total_amount"),
              F.grouping("fraud_category").alias("g_cat"),
              F.grouping("transaction_type").alias("g_type")))
    return g.select(
        "fraud_category", "transaction_type",
        ((F.col("g_type") == 1) & (F.col("g_cat") == 0)).alias("is_subtotal"),
        (F.col("g_cat") == 1).alias("is_grand_total"),
        "cnt", "avg_amount", "total_amount")


FRAUD_TYPE_ROLLUP_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments),
k AS (SELECT coalesce(fraud_type, 'NOT FRAUD') AS fraud_category, transaction_type, amount
      FROM p WHERE is_fraud = 1 OR fraud_type IS NULL)
SELECT fraud_category, transaction_type,
       grouping(transaction_type) = 1 AND grouping(fraud_category) = 0 AS is_subtotal,
       grouping(fraud_category) = 1 AS is_grand_total,
       count(*) AS cnt, {sq.mean_money("amount")} AS avg_amount, {sq.sum_money("amount")} AS total_amount
FROM k GROUP BY ROLLUP (fraud_category, transaction_type)
"""


# --------------------------------------------------------------------------
RETRY_PATTERNS = ["Failed->Success (within 5min)", "Failed->Fraud",
                  "Direct Fraud Success", "Normal"]


def classify_retry(status, ts, is_fraud, next_status, next_ts, next_fraud,
                   secs: int = 300) -> F.Column:
    """Pattern of one payment given the sender's next payment: a quick
    success after a failure, fraud after a failure, a direct fraudulent
    success, or normal.  Receivers need not match."""
    gap = F.unix_micros(F.to_timestamp(next_ts)) - F.unix_micros(F.to_timestamp(ts))
    failed = status == "FAILED"
    return (F.when(failed & (next_status == "SUCCESS") & (gap < secs * 1_000_000),
                   RETRY_PATTERNS[0])
            .when(failed & (next_fraud == 1), RETRY_PATTERNS[1])
            .when((status == "SUCCESS") & (is_fraud == 1), RETRY_PATTERNS[2])
            .otherwise(RETRY_PATTERNS[3]))


def retry_classified(payments: DataFrame, secs: int = 300) -> DataFrame:
    """Every payment with its sender's next payment and its pattern.

    The next payment is found per sender in (timestamp, transaction_id)
    order with :func:`with_next_row`, bucketed by day so a very active
    sender is spread over many tasks."""
    p = payments.withColumn("status", norm_upper("transaction_status"))
    n = with_next_row(p, "sender_id", ["timestamp", "transaction_id"],
                      ["status", "timestamp", "is_fraud"],
                      bucket=F.to_date("timestamp"))
    return n.withColumn("pattern", classify_retry(
        F.col("status"), F.col("timestamp"), F.col("is_fraud"),
        F.col("next_status"), F.col("next_timestamp"), F.col("next_is_fraud"), secs))


def summarize_retry(classified: DataFrame) -> DataFrame:
    """Occurrences, fraud involvement and the share followed by fraud, per
    pattern."""
    next_fraud = F.coalesce(F.col("next_is_fraud"), F.lit(0)) == 1
    return (classified.groupBy("pattern")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 count_when((F.col("is_fraud") == 1) | next_fraud).alias("fraud_in_pattern"),
                 count_when(next_fraud).alias("_leads"))
            .select("pattern", "occurrences", "fraud_in_pattern",
                    pct("_leads", "occurrences", 3).alias("leads_to_fraud_pct")))


def fraud_retry_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each payment by what the same sender did next and count the
    patterns."""
    p = payments_once(spark, data_dir, ["sender_id", "timestamp", "transaction_status", "is_fraud"])
    return summarize_retry(retry_classified(p))


FRAUD_RETRY_PATTERNS_SQL = f"""
WITH p AS (SELECT DISTINCT transaction_id, sender_id, "timestamp" AS ts,
                  upper(trim(transaction_status)) AS status, is_fraud FROM payments),
n AS (SELECT *, lead(status) OVER w AS nst, lead(ts) OVER w AS nts, lead(is_fraud) OVER w AS nfr
      FROM p WINDOW w AS (PARTITION BY sender_id ORDER BY ts, transaction_id)),
c AS (SELECT *, CASE
        WHEN status = 'FAILED' AND nst = 'SUCCESS' AND epoch_us(nts) - epoch_us(ts) < 300000000
          THEN 'Failed->Success (within 5min)'
        WHEN status = 'FAILED' AND nfr = 1 THEN 'Failed->Fraud'
        WHEN status = 'SUCCESS' AND is_fraud = 1 THEN 'Direct Fraud Success'
        ELSE 'Normal' END AS pattern FROM n)
SELECT pattern, count(*) AS occurrences,
       count(*) FILTER (WHERE is_fraud = 1 OR coalesce(nfr, 0) = 1) AS fraud_in_pattern,
       {sq.pct("count(*) FILTER (WHERE coalesce(nfr, 0) = 1)", "count(*)", 3)} AS leads_to_fraud_pct
FROM c GROUP BY pattern
"""


# --------------------------------------------------------------------------
def fraud_rolling_rate(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Daily fraud rate and the rolling rate over the last ``days`` calendar
    days as a ratio of rolling sums.

    Each daily row is fanned out to the dates it contributes to, so the
    rolling sums are an ordinary distributed aggregate rather than a window
    over one partition."""
    p = payments_once(spark, data_dir, ["timestamp", "is_fraud"])
    daily = (p.groupBy(F.to_date("timestamp").alias("txn_date"))
             .agg(F.count(F.lit(1)).alias("daily_txns"),
                  F.sum("is_fraud").cast("long").alias("daily_frauds")))
    spread = (daily.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"),
                           "txn_date", "daily_txns", "daily_frauds")
              .groupBy(F.date_add("txn_date", F.col("k")).alias("txn_date"))
              .agg(F.sum("daily_txns").alias("rolling_txns"),
                   F.sum("daily_frauds").alias("rolling_frauds")))
    return (daily.join(spread, "txn_date").select(
        "txn_date", "daily_txns", "daily_frauds",
        pct("daily_frauds", "daily_txns", 3).alias("daily_rate_pct"),
        F.col("rolling_txns").cast("long"), F.col("rolling_frauds").cast("long"),
        pct("rolling_frauds", "rolling_txns", 3).alias("rolling_rate_pct")))


FRAUD_ROLLING_RATE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments),
d AS (SELECT CAST("timestamp" AS DATE) AS txn_date, count(*) AS daily_txns,
             sum(is_fraud)::BIGINT AS daily_frauds FROM p GROUP BY 1),
r AS (SELECT a.txn_date, sum(b.daily_txns)::BIGINT AS rolling_txns, sum(b.daily_frauds)::BIGINT AS rolling_frauds
      FROM d a JOIN d b ON b.txn_date BETWEEN a.txn_date - 6 AND a.txn_date GROUP BY a.txn_date)
SELECT d.txn_date, daily_txns, daily_frauds, {sq.pct("daily_frauds", "daily_txns", 3)} AS daily_rate_pct,
       rolling_txns, rolling_frauds, {sq.pct("rolling_frauds", "rolling_txns", 3)} AS rolling_rate_pct
FROM d JOIN r USING (txn_date)
"""


# --------------------------------------------------------------------------
def day_part(hour: F.Column) -> F.Column:
    """Day part of an hour: late night from 0, morning from 5, afternoon from
    12, evening from 17, night from 21."""
    return (F.when(hour < 5, "Late Night").when(hour < 12, "Morning")
            .when(hour < 17, "Afternoon").when(hour < 21, "Evening").otherwise("Night"))


def fraud_risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate for all 168 weekday-by-hour cells, zero-filled."""
    p = payments_once(spark, data_dir, ["timestamp", "is_fraud"])
    g = (p.groupBy((F.weekday("timestamp") + 1).alias("weekday"),
                   F.hour("timestamp").alias("hour"))
         .agg(F.count(F.lit(1)).alias("txns"),
              F.sum("is_fraud").cast("long").alias("frauds")))
    cells = int_spine(spark, 0, 167, "cell").select(
        (F.col("cell") / 24 + 1).cast("int").alias("weekday"),
        (F.col("cell") % 24).cast("int").alias("hour"))
    return (cells.join(g, ["weekday", "hour"], "left").select(
        "weekday", "hour", day_part(F.col("hour")).alias("day_part"),
        F.coalesce("txns", F.lit(0)).alias("txns"),
        F.coalesce("frauds", F.lit(0)).cast("long").alias("frauds"),
        F.coalesce(pct("frauds", "txns", 3), F.lit(0.0)).alias("fraud_rate_pct")))


FRAUD_RISK_HEATMAP_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments),
g AS (SELECT CAST(isodow("timestamp") AS INTEGER) AS weekday, CAST(hour("timestamp") AS INTEGER) AS hour,
             count(*) AS txns, sum(is_fraud)::BIGINT AS frauds FROM p GROUP BY 1, 2),
cells AS (SELECT CAST(d.range AS INTEGER) AS weekday, CAST(h.range AS INTEGER) AS hour
          FROM range(1, 8) d, range(0, 24) h)
SELECT cells.weekday, cells.hour,
       CASE WHEN cells.hour < 5 THEN 'Late Night' WHEN cells.hour < 12 THEN 'Morning'
            WHEN cells.hour < 17 THEN 'Afternoon' WHEN cells.hour < 21 THEN 'Evening' ELSE 'Night' END AS day_part,
       coalesce(txns, 0) AS txns, coalesce(frauds, 0)::BIGINT AS frauds,
       coalesce({sq.pct("frauds", "txns", 3)}, 0) AS fraud_rate_pct
FROM cells LEFT JOIN g USING (weekday, hour)
"""


# --------------------------------------------------------------------------
def fraud_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, frauds caught, precision and recall of four fixed rules, all
    evaluated in one aggregate pass."""
    p = payments_once(spark, data_dir, ["timestamp", "amount", "is_new_receiver",
                                        "device_type", "is_fraud"])
    h = F.hour("timestamp")
    late = (h >= 23) | (h < 5)
    a = F.col("amount")
    rules = {
        1: late & (a > 2000),
        2: (F.col("is_new_receiver") == 1) & (a > 1000),
        3: (a == 4999) | (a == 9999),
        4: (F.col("device_type") == "Feature Phone") & late & (F.col("is_new_receiver") == 1),
    }
    fraud = F.col("is_fraud") == 1
    aggs = [F.count(F.when(fraud, 1)).alias("all_fraud")]
    for n, cond in rules.items():
        aggs += [count_when(cond).alias(f"h{n}"), count_when(cond & fraud).alias(f"f{n}")]
    one = p.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("rule_no"), F.col(f"h{n}").alias("hits"),
                              F.col(f"f{n}").alias("fraud_hits")) for n in rules])
    return (one.select(F.inline(rows), "all_fraud").select(
        "rule_no", "hits", "fraud_hits",
        pct("fraud_hits", "hits", 3).alias("precision_pct"),
        pct("fraud_hits", "all_fraud", 3).alias("recall_pct")))


FRAUD_RULE_BACKTEST_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments),
f AS (SELECT *, hour("timestamp") >= 23 OR hour("timestamp") < 5 AS late FROM p),
r AS (
  SELECT 1 AS rule_no, (late AND amount > 2000) AS hit, is_fraud FROM f
  UNION ALL SELECT 2, (is_new_receiver = 1 AND amount > 1000), is_fraud FROM f
  UNION ALL SELECT 3, (amount = 4999 OR amount = 9999), is_fraud FROM f
  UNION ALL SELECT 4, (device_type = 'Feature Phone' AND late AND is_new_receiver = 1), is_fraud FROM f),
t AS (SELECT count(*) FILTER (WHERE is_fraud = 1) AS all_fraud FROM p)
SELECT CAST(rule_no AS INTEGER) AS rule_no, count(*) FILTER (WHERE hit) AS hits,
       count(*) FILTER (WHERE hit AND is_fraud = 1) AS fraud_hits,
       {sq.pct("count(*) FILTER (WHERE hit AND is_fraud = 1)", "count(*) FILTER (WHERE hit)", 3)} AS precision_pct,
       {sq.pct("count(*) FILTER (WHERE hit AND is_fraud = 1)", "any_value(all_fraud)", 3)} AS recall_pct
FROM r, t GROUP BY rule_no
"""


# --------------------------------------------------------------------------
FESTIVE_MONTHS = [10, 11, 12]


def fraud_segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's share of all fraud and its own fraud rate, with the
    festive months (October to December) against the rest of the year."""
    p = payments_once(spark, data_dir, SEGMENT_DIMENSIONS + ["timestamp", "is_fraud"])
    season = F.when(F.month("timestamp").isin(FESTIVE_MONTHS), "festive").otherwise("other")
    dims = [(d, F.col(d)) for d in ["transaction_type", "upi_app", "device_type", "time_of_day"]]
    dims.append(("season", season))
    g = (_by_dimension(p, dims, ["is_fraud"]).groupBy("dimension", "segment")
         .agg(F.count(F.lit(1)).alias("rows"), F.sum("is_fraud").cast("long").alias("frauds")))
    total = p.agg(F.sum("is_fraud").alias("all_fraud"))
    return with_scalars(g, total).select(
        "dimension", "segment", "frauds",
        rnd(F.when(F.col("all_fraud") > 0, F.col("frauds") * 100.0 / F.col("all_fraud")), 3)
        .alias("fraud_share_pct"),
        pct("frauds", "rows", 3).alias("fraud_rate_pct"))


FRAUD_SEGMENT_SHARE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM payments),
d AS (
  SELECT 'transaction_type' AS dimension, transaction_type AS segment, is_fraud FROM p
  UNION ALL SELECT 'upi_app', upi_app, is_fraud FROM p
  UNION ALL SELECT 'device_type', device_type, is_fraud FROM p
  UNION ALL SELECT 'time_of_day', time_of_day, is_fraud FROM p
  UNION ALL SELECT 'season', CASE WHEN month("timestamp") IN (10, 11, 12) THEN 'festive' ELSE 'other' END, is_fraud FROM p),
t AS (SELECT sum(is_fraud) AS all_fraud FROM p)
SELECT dimension, segment, sum(is_fraud)::BIGINT AS frauds,
       {sq.pct("sum(is_fraud)", "any_value(all_fraud)", 3)} AS fraud_share_pct,
       {sq.pct("sum(is_fraud)", "count(*)", 3)} AS fraud_rate_pct
FROM d, t GROUP BY dimension, segment
"""


# --------------------------------------------------------------------------
def payment_amount_quantiles_approx(spark: SparkSession, data_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate amount quartiles and 90th/99th percentiles per transaction
    type and fraud flag.  Each group keeps a bounded sketch (rank error
    about 1/accuracy of the group size), so no group's values are ever
    gathered in one place."""
    p = payments_once(spark, data_dir, ["transaction_type", "is_fraud", "amount"])
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    g = (p.groupBy("transaction_type", "is_fraud")
         .agg(F.count(F.lit(1)).alias("txns"),
              F.percentile_approx("amount", qs, accuracy).alias("q")))
    names = ["p25", "p50", "p75", "p90", "p99"]
    return g.select("transaction_type", "is_fraud", "txns",
                    *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


# --------------------------------------------------------------------------
def seeded_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """``n`` rows chosen uniformly without replacement, reproducibly.

    Rows are ranked by a 64-bit hash of (key, seed), ties broken by the key,
    so the choice depends only on the data and the seed, never on
    partitioning or file order.  Each task keeps its own best ``n`` before
    the final merge."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return df.orderBy(h, F.col(key)).limit(n)


def payments_seeded_sample(spark: SparkSession, data_dir: str, n: int = 1000,
                           seed: int = 42) -> DataFrame:
    """A fixed-size, repeatable random sample of distinct payments."""
    cols = ["timestamp", "sender_id", "receiver_id", "amount", "is_fraud",
            "fraud_type", "transaction_status"]
    p = payments_once(spark, data_dir, cols)
    return seeded_sample(p, "transaction_id", n, seed).select("transaction_id", *cols)


# --------------------------------------------------------------------------
def clean_payments(raw: DataFrame) -> DataFrame:
    """One row per transaction, status trimmed and upper-cased, with the
    first day of the transaction's month."""
    return (raw.dropDuplicates(["transaction_id"])
            .withColumn("transaction_status", norm_upper("transaction_status"))
            .withColumn("txn_month", F.trunc(F.to_date("timestamp"), "month")))


def ingest_payments(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Merge a batch of raw payments into the month-partitioned table at
    ``target`` and return the table.

    Only the months present in the batch are rewritten (dynamic partition
    overwrite).  Existing rows of those months are merged with the batch by
    transaction_id, so re-running a batch or loading overlapping batches
    never duplicates a row.  The merged months are staged under the
    checkpoint folder before they replace the live partitions, because a
    job may not overwrite the files it is reading.
    """
    batch = clean_payments(raw)
    cols = [f.name for f in SCHEMAS["payments"].fields] + ["txn_month"]
    merged = batch
    if find_paths(spark, target):
        months = batch.select("txn_month").distinct()
        current = spark.read.parquet(target).join(months, "txn_month", "left_semi")
        merged = current.select(*cols).unionByName(batch.select(*cols)) \
            .dropDuplicates(["transaction_id"])
    stage = run_folder(spark, "payments-stage")
    write_table(merged.select(*cols), stage, ["txn_month"])
    staged = spark.read.parquet(stage)
    write_table(staged.select(*cols), target, ["txn_month"], keep_other_partitions=True)
    return spark.read.parquet(target).select(*cols)


def payments_ingest_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load raw payments with the declared schema, drop re-delivered copies,
    normalise status and store a month-partitioned clean table; safe to
    rerun.  Returns the stored table."""
    target = target or run_folder(spark, "payments-clean") + "/payments"
    raw = spark.read.schema(SCHEMAS["payments"]).parquet(table_path(data_dir, "payments"))
    return ingest_payments(spark, raw, target)


PAYMENTS_INGEST_JOB_SQL = """
SELECT DISTINCT transaction_id, "timestamp", sender_id, receiver_id, sender_city, receiver_city,
       amount, transaction_type, upi_app, time_of_day, device_type, is_new_receiver, is_fraud,
       fraud_type, upper(trim(transaction_status)) AS transaction_status,
       CAST(date_trunc('month', "timestamp") AS DATE) AS txn_month
FROM payments
"""


# --------------------------------------------------------------------------
def daily_snapshot(payments: DataFrame) -> DataFrame:
    """Volumes, fraud and failures of each day and app, from distinct payments."""
    fraud = F.col("is_fraud") == 1
    return payments.groupBy(F.to_date("timestamp").alias("txn_date"), "upi_app").agg(
        F.count(F.lit(1)).alias("txns"), sum_money("amount").alias("total_amount"), count_when(fraud).alias("frauds"),
        F.coalesce(sum_money("amount", fraud), F.lit(0.0)).alias("fraud_amount"),
        count_when(norm_upper("transaction_status") == "FAILED").alias("failed"))


def refresh_daily_snapshot(spark: SparkSession, batch: DataFrame, out_dir: str) -> DataFrame:
    """Add a batch of raw payments to the stored ones under ``out_dir`` and
    recompute the days that it touched, late payments' days included.

    The snapshot is partitioned by day, and only those days are replaced, from
    the stored payments.  So a batch that is repeated, also after a stop
    halfway, leaves the same rows."""
    days = batch.select(F.to_date("timestamp").alias("txn_date")).distinct()
    months = [r[0] for r in days.select(F.trunc("txn_date", "month")).distinct().collect()]
    stored = ingest_payments(spark, batch, f"{out_dir}/payments").where(F.col("txn_month").isin(months))
    touched = stored.join(F.broadcast(days), F.to_date("timestamp") == F.col("txn_date"), "left_semi")
    target = f"{out_dir}/daily_snapshot"
    write_table(daily_snapshot(touched).repartition("txn_date"), target, ["txn_date"], keep_other_partitions=True)
    columns = ["txn_date", "upi_app", "txns", "total_amount", "frauds", "fraud_amount", "failed"]
    return spark.read.schema(SNAPSHOT_COLUMNS).parquet(target).select(*columns)


SNAPSHOT_COLUMNS = ("upi_app string, txns bigint, total_amount double, frauds bigint, fraud_amount double, failed bigint, "
                    "txn_date date")


def payments_daily_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored snapshot of payments per day and app, brought up to date
    with the payments of ``data_dir``."""
    return refresh_daily_snapshot(spark, read_table(spark, data_dir, "payments"),
                                  out_dir or run_folder(spark, "payments-snapshot"))


PAYMENTS_DAILY_SNAPSHOT_SQL = f"""
WITH p AS (SELECT DISTINCT ON (transaction_id) * FROM payments)
SELECT CAST("timestamp" AS DATE) AS txn_date, upi_app, count(*) AS txns, sum({sq.cents("amount")}) / 100.0 AS total_amount,
       count(*) FILTER (WHERE is_fraud = 1) AS frauds,
       coalesce(sum({sq.cents("amount")}) FILTER (WHERE is_fraud = 1), 0) / 100.0 AS fraud_amount,
       count(*) FILTER (WHERE upper(trim(transaction_status)) = 'FAILED') AS failed
FROM p GROUP BY 1, 2
"""
