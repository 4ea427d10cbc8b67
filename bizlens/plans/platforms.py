"""Competitor benchmarking of quick-commerce platforms over their orders.

Input ``platform_orders``: order_id, platform, city, product_category,
payment_method, order_hour int, order_value, discount_amount,
delivery_time_min.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions import count_when, ratio_round, rnd


def net_order_value(orders: DataFrame) -> DataFrame:
    """Discount and net value of each order, rounded to two places."""
    return orders.withColumn("discount_amount", rnd("discount_amount", 2)).withColumn(
        "net_order_value", rnd(F.col("order_value") - F.col("discount_amount"), 2))


def platform_comparison(orders: DataFrame) -> DataFrame:
    """Per platform: orders, mean delivery time, discount, gross and net
    order value."""
    return net_order_value(orders).groupBy("platform").agg(
        F.count(F.lit(1)).alias("orders"), rnd(F.avg("delivery_time_min"), 2).alias("avg_delivery_min"),
        rnd(F.avg("discount_amount"), 2).alias("avg_discount"), rnd(F.avg("order_value"), 2).alias("avg_order_value"),
        rnd(F.avg("net_order_value"), 2).alias("avg_net_order_value"))


def platform_mix(orders: DataFrame, dims=("city", "payment_method", "product_category")) -> DataFrame:
    """Order counts of every platform by each dimension value, zero-filled,
    with each row's platform shares."""
    platforms = orders.select("platform").distinct()
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
    fanned = orders.select(F.inline(pairs), "platform")
    counts = fanned.groupBy("dimension", "value", "platform").agg(F.count(F.lit(1)).alias("orders"))
    values = fanned.select("dimension", "value").distinct()
    grid = values.crossJoin(F.broadcast(platforms))
    j = grid.join(counts, ["dimension", "value", "platform"], "left").withColumn(
        "orders", F.coalesce("orders", F.lit(0)).cast("long"))
    row = F.sum("orders").over(Window.partitionBy("dimension", "value"))
    return j.withColumn("row_share_pct", ratio_round("orders", row, 2, 100))


def peak_share(orders: DataFrame, start_hour: int = 18, end_hour: int = 22) -> DataFrame:
    """Each platform's share of all orders placed in hours start..end
    inclusive."""
    peak = orders.filter(F.col("order_hour").between(start_hour, end_hour))
    g = peak.groupBy("platform").agg(F.count(F.lit(1)).alias("peak_orders"))
    tot = peak.agg(F.count(F.lit(1)).alias("_t"))
    return g.crossJoin(tot).select("platform", "peak_orders",
                                   ratio_round("peak_orders", "_t", 2, 100).alias("peak_share_pct"))
