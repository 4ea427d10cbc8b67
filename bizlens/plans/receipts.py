"""Monthly retail report from till receipts.

A basket is all lines of an order; the order gives its month and says
whether a member bought it.  The lines are joined to their orders once and
kept as one row per product of a basket, from which every table of the
report is built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.operators.quantiles import exact_quantiles, null_safe_join
from bizlens.plans.retail import commonest_triples
from bizlens.session import run_folder
from bizlens.sources import read_table, write_table

TOP_PRODUCTS = 3


def is_member(customer: Column) -> Column:
    """Whether a customer is a member: those with even numbers are."""
    return F.coalesce(customer % 2 == 0, F.lit(False))


def basket_items(lines: DataFrame, orders: DataFrame, month: dt.date | None = None) -> DataFrame:
    """One row per basket and product, with the basket's ``month_start`` and
    ``member``, and quantity, revenue before discount and discount value.

    Repeated lines all count.  Baskets without an order have no month and
    count as a guest's.  With ``month``, only the baskets of that month are
    kept, by a date range that reaches the scan of the orders."""
    known = orders.select(F.col("o_orderkey").alias("l_orderkey"), F.trunc("o_orderdate", "month").alias("month_start"),
                          is_member(F.col("o_custkey")).alias("member"))
    if month is not None:
        first = dt.datetime(month.year, month.month, 1)
        after = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
        day = orders["o_orderdate"]
        known = known.where((day >= F.lit(first).cast("timestamp_ntz")) & (day < F.lit(after).cast("timestamp_ntz")))
    amount = lambda value: F.sum(F.coalesce(value, F.lit(0.0)))
    return lines.join(known, "l_orderkey", "left" if month is None else "inner").groupBy(
        "l_orderkey", "month_start", F.coalesce("member", F.lit(False)).alias("member"), "l_partkey").agg(
        amount(F.col("l_quantity")).alias("quantity"), amount(F.col("l_extendedprice")).alias("revenue"),
        amount(F.col("l_extendedprice") * F.col("l_discount")).alias("discount"))


def baskets_of(items: DataFrame) -> DataFrame:
    """One row per basket: month, member, number of products, revenue and discount."""
    return items.groupBy("l_orderkey", "month_start", "member").agg(
        F.count("l_partkey").alias("products"), F.sum("revenue").alias("revenue"), F.sum("discount").alias("discount"))


def monthly_baskets(baskets: DataFrame) -> DataFrame:
    """Number, size and value of the baskets of each month, and the split
    between members and guests."""
    revenue_of = lambda who: F.avg(F.when(who, F.col("revenue")))
    months = baskets.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("baskets"), F.avg("products").alias("avg_products"), F.avg("discount").alias("avg_discount"),
        (100 * F.avg(F.col("member").cast("int"))).alias("member_pct"),
        revenue_of(F.col("member")).alias("member_revenue"), revenue_of(~F.col("member")).alias("guest_revenue"))
    quartiles = exact_quantiles(baskets, "revenue", [0.25, 0.5, 0.75], ["month_start"])
    return null_safe_join(months, quartiles, ["month_start"], "left").select(
        "month_start", "baskets", "avg_products", F.col("q0").alias("revenue_p25"), F.col("q1").alias("revenue_p50"),
        F.col("q2").alias("revenue_p75"), "avg_discount", "member_pct", "member_revenue", "guest_revenue")


def monthly_products(items: DataFrame, baskets: DataFrame) -> DataFrame:
    """Quantity, revenue, discount and share of the month's baskets of each
    product.  Lines without a product make up one row without one."""
    sold = items.groupBy("month_start", "l_partkey").agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"), F.sum("discount").alias("discount"),
        F.count(F.lit(1)).alias("in_baskets"))
    months = baskets.groupBy("month_start").agg(F.count(F.lit(1)).alias("baskets"))
    return null_safe_join(sold, months, ["month_start"]).select(
        "month_start", "l_partkey", "quantity", "revenue", "discount",
        (100 * F.col("in_baskets") / F.col("baskets")).alias("basket_pct"))


def monthly_shares(products: DataFrame, parts: DataFrame) -> DataFrame:
    """Share of each segment (brand) and category (type) in a month's revenue."""
    labels = F.inline(F.array(F.struct(F.lit("segment").alias("level"), F.col("p_brand").alias("label")),
                              F.struct(F.lit("category").alias("level"), F.col("p_type").alias("label"))))
    sums = (products.join(parts, F.col("l_partkey") == F.col("p_partkey"), "left").select("month_start", "revenue", labels)
            .groupBy("month_start", "level", "label").agg(F.sum("revenue").alias("revenue")))
    whole = F.sum("revenue").over(Window.partitionBy("month_start", "level"))  # one row per brand or type
    return sums.withColumn("share_pct", F.try_divide(100 * F.col("revenue"), whole))


def monthly_top_products(products: DataFrame) -> DataFrame:
    """The products with the highest revenue of each month, ties kept."""
    place = F.rank().over(Window.partitionBy("month_start").orderBy(F.desc("revenue")))
    return products.where("l_partkey IS NOT NULL").withColumn("place", place).where(F.col("place") <= TOP_PRODUCTS)


def monthly_top_triples(items: DataFrame) -> DataFrame:
    """The commonest combinations of three products in the baskets of each
    month, ties kept.

    The three smallest products of every basket make one triple of it; the
    largest count among these bounds the search for frequent ones."""
    lines = items.where("l_orderkey IS NOT NULL AND l_partkey IS NOT NULL").select(
        F.coalesce(F.col("month_start").cast("string"), F.lit("")).alias("month"), "l_orderkey", "l_partkey")
    firsts = lines.groupBy("month", "l_orderkey").agg(F.array_sort(F.collect_set("l_partkey")).alias("parts")).where(
        "size(parts) >= 3").groupBy("month", F.slice("parts", 1, 3)).count()
    return commonest_triples(lines, firsts.groupBy("month").agg(F.max("count").alias("lb")), ["month"]).select(
        F.to_date(F.nullif("month", F.lit(""))).alias("month_start"), "part_a", "part_b", "part_c", "baskets")


def retail_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      month: dt.date | None = None) -> DataFrame:
    """Number and value of baskets and the member split of every month, or of
    the chosen ``month``.

    Publishes under ``out_dir``: ``basket_items`` and ``baskets``, the rows
    behind the report; ``products``, each product's monthly sales;
    ``shares`` of segments and categories; ``top_products`` and
    ``top_triples``; and the report itself as ``months``."""
    out = out_dir or run_folder(spark, "retail-report")

    def published(name: str, table: DataFrame) -> DataFrame:
        write_table(table, f"{out}/{name}")
        return spark.read.schema(table.schema).parquet(f"{out}/{name}")

    lines = read_table(spark, data_dir, "lineitem")
    items = published("basket_items", basket_items(lines, read_table(spark, data_dir, "orders"), month))
    baskets = published("baskets", baskets_of(items))
    products = published("products", monthly_products(items, baskets))
    published("shares", monthly_shares(products, read_table(spark, data_dir, "part")))
    published("top_products", monthly_top_products(products))
    published("top_triples", monthly_top_triples(items))
    return published("months", monthly_baskets(baskets))


RETAIL_REPORT_JOB_SQL = """
WITH b AS (SELECT l_orderkey, any_value(CAST(date_trunc('month', o_orderdate) AS DATE)) AS month_start,
                  coalesce(any_value(o_custkey) % 2 = 0, false) AS member, count(DISTINCT l_partkey) AS products,
                  coalesce(sum(l_extendedprice), 0) AS revenue, coalesce(sum(l_extendedprice * l_discount), 0) AS discount
           FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey GROUP BY l_orderkey)
SELECT month_start, count(*) AS baskets, avg(products) AS avg_products, quantile_cont(revenue, 0.25) AS revenue_p25,
       quantile_cont(revenue, 0.5) AS revenue_p50, quantile_cont(revenue, 0.75) AS revenue_p75, avg(discount) AS avg_discount,
       100 * avg(member::INT) AS member_pct, avg(revenue) FILTER (WHERE member) AS member_revenue,
       avg(revenue) FILTER (WHERE NOT member) AS guest_revenue
FROM b GROUP BY month_start
"""


# --------------------------------------------------------------------------
def retail_monthly_report(spark: SparkSession, data_dir: str, month: dt.date | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """The product, basket and split reports of one month (default: the
    latest with an order) as rows of report, label, measure and value."""
    if month is None:
        month = read_table(spark, data_dir, "orders").agg(F.max("o_orderdate")).first()[0] or dt.date(1970, 1, 1)
    out = out_dir or run_folder(spark, "retail-month")
    months = retail_report_job(spark, data_dir, out, month)
    products, shares = (spark.read.parquet(f"{out}/{name}") for name in ("products", "shares"))
    split = ["member_pct", "member_revenue", "guest_revenue"]

    def rows(table: DataFrame, report: str, label: Column, measures: list[str]) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures))
        return table.select("month_start", F.lit(report).alias("report"), label.cast("string").alias("label"), F.inline(cells))

    everyone = F.lit("all")
    return (rows(products, "product", F.col("l_partkey"), ["quantity", "revenue", "discount", "basket_pct"])
            .unionByName(rows(months, "basket", everyone, [c for c in months.columns[1:] if c not in split]))
            .unionByName(rows(months, "split", everyone, split))
            .unionByName(rows(shares, "split", F.concat_ws(" ", "level", "label"), ["revenue", "share_pct"])))
