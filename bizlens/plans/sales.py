"""Sales reporting digest behind a periodic business report.

Input ``sales``: date, product, category, price, discount_pct,
units_sold, revenue.  The digest is a set of small grouped aggregates
returned together as (section, label, value) rows; top lists are top-k
reports over aggregated products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions import rnd


def sales_digest(sales: DataFrame, top: int = 5) -> DataFrame:
    """Totals, mean discount, top products by revenue, revenue and units per
    category, the monthly trend and the best and worst month."""
    tot = sales.agg(F.sum("revenue").alias("r"), F.sum("units_sold").alias("u"),
                    F.avg("discount_pct").alias("d"), F.count(F.lit(1)).alias("n"))
    totals = tot.select(F.inline(F.array(
        F.struct(F.lit("totals").alias("section"), F.lit("revenue").alias("label"), rnd("r", 2).alias("value")),
        F.struct(F.lit("totals").alias("section"), F.lit("units").alias("label"), F.col("u").cast("double").alias("value")),
        F.struct(F.lit("totals").alias("section"), F.lit("rows").alias("label"), F.col("n").cast("double").alias("value")),
        F.struct(F.lit("totals").alias("section"), F.lit("avg_discount_pct").alias("label"), rnd("d", 2).alias("value")))))
    prod = sales.groupBy("product").agg(F.sum("revenue").alias("r"))
    top_p = (prod.orderBy(F.col("r").desc(), "product").limit(top)
             .select(F.lit("top_products").alias("section"), F.col("product").alias("label"), rnd("r", 2).alias("value")))
    cat = sales.groupBy("category").agg(F.sum("revenue").alias("r"), F.sum("units_sold").alias("u"))
    cat_r = cat.select(F.lit("category_revenue").alias("section"), F.col("category").alias("label"),
                       rnd("r", 2).alias("value"))
    cat_u = cat.select(F.lit("category_units").alias("section"), F.col("category").alias("label"),
                       F.col("u").cast("double").alias("value"))
    month = sales.groupBy(F.date_format("date", "yyyy-MM").alias("m")).agg(F.sum("revenue").alias("r"))
    trend = month.select(F.lit("monthly_revenue").alias("section"), F.col("m").alias("label"), rnd("r", 2).alias("value"))
    ext = month.agg(F.max_by("m", "r").alias("best"), F.max("r").alias("br"),
                    F.min_by("m", "r").alias("worst"), F.min("r").alias("wr"))
    bw = ext.select(F.inline(F.array(
        F.struct(F.lit("best_month").alias("section"), F.col("best").alias("label"), rnd("br", 2).alias("value")),
        F.struct(F.lit("worst_month").alias("section"), F.col("worst").alias("label"), rnd("wr", 2).alias("value")))))
    out = totals
    for part in (top_p, cat_r, cat_u, trend, bw):
        out = out.unionByName(part)
    return out


def discount_vs_revenue(sales: DataFrame, top: int = 5) -> DataFrame:
    """Mean discount and revenue per product, with the most discounted
    products ranked."""
    g = sales.groupBy("product").agg(rnd(F.avg("discount_pct"), 2).alias("avg_discount_pct"),
                                     rnd(F.sum("revenue"), 2).alias("revenue"))
    # rank from cumulative counts of the distinct rounded discounts (a
    # small set), joined back: no window holds every product
    vals = g.groupBy("avg_discount_pct").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col("avg_discount_pct").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = vals.select("avg_discount_pct", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")
                        .alias("discount_rank"))
    return g.join(ranks, "avg_discount_pct").select(
        "product", "avg_discount_pct", "revenue", "discount_rank",
        (F.col("discount_rank") <= top).alias("most_discounted"))
