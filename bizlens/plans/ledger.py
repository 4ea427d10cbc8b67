"""Neobank ledger analytics: transaction mix, monthly activity, month-end
balances and balance movement.

Every ledger row counts (identical entries are legitimate).  Balances are
built from per-(customer, month) net changes; the calendar of months is
generated per customer from the table's global first and last month, and
the running balance is a window over at most that many rows per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import count_when, norm_lower, ratio_round
from bizlens.functions import sqltext as sq
from bizlens.operators.basics import with_scalars
from bizlens.operators.quantiles import exact_quantiles, null_safe_join
from bizlens.sources import read_table


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_txns").withColumn("t", norm_lower("txn_type"))


def signed_amount() -> F.Column:
    """Deposits add, purchases and withdrawals subtract, other types count 0."""
    return (F.when(F.col("t") == "deposit", F.col("txn_amount"))
            .when(F.col("t").isin("purchase", "withdrawal"), -F.col("txn_amount"))
            .otherwise(F.lit(0))).cast("long")


def ledger_txn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total per type, with customers and per-customer means."""
    g = ledger(spark, data_dir).groupBy(F.col("t").alias("txn_type")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum("txn_amount").cast("long").alias("total_amount"),
        F.count_distinct("customer_id").alias("customers"))
    return g.select("txn_type", "txns", "total_amount", "customers",
                    ratio_round("txns", "customers", 2).alias("avg_txns_per_customer"),
                    ratio_round("total_amount", "txns", 2).alias("avg_amount"))


LEDGER_TXN_SUMMARY_SQL = f"""
SELECT lower(trim(txn_type)) AS txn_type, count(*) AS txns, sum(txn_amount)::BIGINT AS total_amount,
       count(DISTINCT customer_id) AS customers,
       {sq.ratio_round("count(*)", "count(DISTINCT customer_id)", 2)} AS avg_txns_per_customer,
       {sq.ratio_round("sum(txn_amount)", "count(*)", 2)} AS avg_amount
FROM bank_txns GROUP BY 1
"""


def ledger_monthly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, customers with two or more deposits and at least one
    purchase or withdrawal."""
    per = ledger(spark, data_dir).groupBy(F.trunc("txn_date", "month").alias("month_start"), "customer_id").agg(
        count_when(F.col("t") == "deposit").alias("dep"),
        count_when(F.col("t").isin("purchase", "withdrawal")).alias("out"))
    g = per.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("customers"),
        count_when((F.col("dep") >= 2) & (F.col("out") >= 1)).alias("active_customers"))
    return g.withColumn("active_pct", ratio_round("active_customers", "customers", 1, 100))


LEDGER_MONTHLY_ACTIVE_SQL = f"""
WITH p AS (SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month_start, customer_id,
                  count(*) FILTER (WHERE lower(trim(txn_type)) = 'deposit') AS dep,
                  count(*) FILTER (WHERE lower(trim(txn_type)) IN ('purchase', 'withdrawal')) AS outs
           FROM bank_txns GROUP BY ALL)
SELECT month_start, count(*) AS customers, count(*) FILTER (WHERE dep >= 2 AND outs >= 1) AS active_customers,
       {sq.ratio_round("count(*) FILTER (WHERE dep >= 2 AND outs >= 1)", "count(*)", 1, 100)} AS active_pct
FROM p GROUP BY month_start
"""


def closing_balances(txns: DataFrame) -> DataFrame:
    """Per customer and month of the table's range: signed net change and
    running month-end balance, carried through months without activity."""
    bounds = txns.agg(F.trunc(F.min("txn_date"), "month").alias("lo"),
                      F.trunc(F.max("txn_date"), "month").alias("hi"))
    net = txns.groupBy("customer_id", F.trunc("txn_date", "month").alias("month_start")).agg(
        F.sum(signed_amount()).alias("net"))
    grid = (with_scalars(txns.select("customer_id").distinct(), bounds)
            .select("customer_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")))
                    .alias("month_start")))
    w = Window.partitionBy("customer_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(net, ["customer_id", "month_start"], "left")
            .withColumn("net_change", F.coalesce("net", F.lit(0)).cast("long"))
            .select("customer_id", "month_start", "net_change",
                    F.sum("net_change").over(w).cast("long").alias("closing_balance")))


def ledger_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end balances per customer."""
    return closing_balances(ledger(spark, data_dir))


_SQL_BAL = """
b AS (SELECT date_trunc('month', min(txn_date)) AS lo, date_trunc('month', max(txn_date)) AS hi FROM bank_txns),
n AS (SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start,
             sum(CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount
                      WHEN lower(trim(txn_type)) IN ('purchase', 'withdrawal') THEN -txn_amount ELSE 0 END) AS net
      FROM bank_txns GROUP BY ALL),
g AS (SELECT c.customer_id, CAST(m.generate_series AS DATE) AS month_start
      FROM (SELECT DISTINCT customer_id FROM bank_txns) c, b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) m),
bal AS (SELECT g.customer_id, g.month_start, coalesce(net, 0)::BIGINT AS net_change,
               sum(coalesce(net, 0)) OVER (PARTITION BY g.customer_id ORDER BY g.month_start)::BIGINT AS closing_balance
        FROM g LEFT JOIN n USING (customer_id, month_start))"""

LEDGER_CLOSING_BALANCES_SQL = f"WITH {_SQL_BAL}\nSELECT * FROM bal\n"


def balance_movement(balances: DataFrame) -> DataFrame:
    """Share of customers opening negative or positive, growing or falling by
    over 5%, or turning from positive to negative (integer comparisons, so
    the 5% thresholds are exact)."""
    per = balances.groupBy("customer_id").agg(
        F.min(F.struct("month_start", "closing_balance")).alias("o"),
        F.max(F.struct("month_start", "closing_balance")).alias("f"))
    o, f = F.col("o.closing_balance"), F.col("f.closing_balance")
    a = per.agg(F.count(F.lit(1)).alias("customers"),
                count_when(o < 0).alias("neg"), count_when(o > 0).alias("pos"),
                count_when((o > 0) & (f * 100 > o * 105)).alias("up"),
                count_when((o > 0) & (f * 100 < o * 95)).alias("down"),
                count_when((o > 0) & (f < 0)).alias("p2n"))
    pc = lambda c: ratio_round(c, "customers", 1, 100)
    return a.select("customers", pc("neg").alias("negative_open_pct"), pc("pos").alias("positive_open_pct"),
                    pc("up").alias("up_5_pct"), pc("down").alias("down_5_pct"),
                    pc("p2n").alias("pos_to_neg_pct"))


def ledger_balance_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance movement between the first and last month of the range."""
    return balance_movement(closing_balances(ledger(spark, data_dir)))


LEDGER_BALANCE_MOVEMENT_SQL = f"""WITH {_SQL_BAL},
p AS (SELECT customer_id, arg_min(closing_balance, month_start) AS o, arg_max(closing_balance, month_start) AS f
      FROM bal GROUP BY customer_id),
a AS (SELECT count(*) AS customers, count(*) FILTER (WHERE o < 0) AS neg, count(*) FILTER (WHERE o > 0) AS pos,
             count(*) FILTER (WHERE o > 0 AND f * 100 > o * 105) AS up,
             count(*) FILTER (WHERE o > 0 AND f * 100 < o * 95) AS down,
             count(*) FILTER (WHERE o > 0 AND f < 0) AS p2n FROM p)
SELECT customers, {sq.ratio_round("neg", "customers", 1, 100)} AS negative_open_pct,
       {sq.ratio_round("pos", "customers", 1, 100)} AS positive_open_pct,
       {sq.ratio_round("up", "customers", 1, 100)} AS up_5_pct,
       {sq.ratio_round("down", "customers", 1, 100)} AS down_5_pct,
       {sq.ratio_round("p2n", "customers", 1, 100)} AS pos_to_neg_pct
FROM a
"""


# --------------------------------------------------------------------------
OPEN_END = "9999-12-31"


def node_allocation(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct nodes overall and per region, and distinct customers
    allocated per region, as (scope, region_name, nodes, customers)."""
    j = nodes.join(regions, "region_id", "left")
    overall = j.agg(F.count_distinct("region_id", "node_id").alias("nodes"),
                    F.count_distinct("customer_id").alias("customers")) \
        .select(F.lit("overall").alias("scope"), F.lit("ALL").alias("region_name"), "nodes", "customers")
    per = j.groupBy("region_name").agg(F.count_distinct("node_id").alias("nodes"),
                                       F.count_distinct("customer_id").alias("customers")) \
        .select(F.lit("region").alias("scope"), "region_name", "nodes", "customers")
    return overall.unionByName(per)


def reallocation_days(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Days customers stay on a node before reallocation: open-ended and
    duplicate intervals dropped, days summed per customer and node; the mean
    overall and the median, 80th and 95th percentiles per region."""
    closed = (nodes.filter(F.col("end_date").isNotNull() & (F.col("end_date") != F.lit(OPEN_END).cast("date")))
              .dropDuplicates(["customer_id", "region_id", "node_id", "start_date", "end_date"]))
    stays = closed.groupBy("customer_id", "region_id", "node_id").agg(
        F.sum(F.datediff("end_date", "start_date")).alias("days"))
    j = stays.join(regions, "region_id", "left")
    ps = [0.5, 0.8, 0.95]
    per = null_safe_join(j.groupBy("region_name").agg(F.count(F.lit(1)).alias("stays"),
                                                      F.round(F.avg("days"), 2).alias("mean_days")),
                         exact_quantiles(j, "days", ps, by=["region_name"]), ["region_name"], "left")
    overall = j.agg(F.count(F.lit(1)).alias("stays"), F.round(F.avg("days"), 2).alias("mean_days")) \
        .crossJoin(exact_quantiles(j, "days", ps)).select(F.lit("ALL").alias("region_name"), "*")
    return per.unionByName(overall).select("region_name", "stays", "mean_days", F.col("q0").alias("median_days"),
                                           F.col("q1").alias("p80_days"), F.col("q2").alias("p95_days"))
