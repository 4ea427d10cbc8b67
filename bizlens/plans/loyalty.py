"""Restaurant loyalty analytics: spend, first and favourite items, purchases
around a membership join date, points and member ranking.

Inputs: ``sales`` (customer_id, order_date date, product_id), ``menu``
(product_id, product_name, price) and ``members`` (customer_id, join_date).
"First" and "last" are per-customer partial aggregates (min/max dates)
joined back, never a window over a customer's whole history; rankings run
over per-(customer, product) or per-(customer, date) aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions import count_when


def priced(sales: DataFrame, menu: DataFrame) -> DataFrame:
    return sales.join(menu, "product_id")


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total spend and distinct visit days per customer."""
    return priced(sales, menu).groupBy("customer_id").agg(
        F.round(F.sum("price"), 2).alias("total_spend"),
        F.count_distinct("order_date").alias("visit_days"))


def _items_on(day_per_customer: DataFrame, sales: DataFrame, menu: DataFrame, day_col: str) -> DataFrame:
    return (sales.join(day_per_customer, "customer_id")
            .filter(F.col("order_date") == F.col(day_col))
            .join(menu, "product_id")
            .select("customer_id", F.col(day_col).alias("order_date"), "product_id", "product_name")
            .distinct())


def first_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Every distinct item each customer bought on their first day."""
    first = sales.groupBy("customer_id").agg(F.min("order_date").alias("first_day"))
    return _items_on(first, sales, menu, "first_day")


def favourites(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The most purchased item overall and each customer's most purchased
    items, ties kept: rows of (scope, customer_id, product, purchases)."""
    per = sales.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("purchases"))
    top_c = (per.withColumn("_m", F.max("purchases").over(Window.partitionBy("customer_id")))
             .filter(F.col("purchases") == F.col("_m")).drop("_m")
             .select(F.lit("customer").alias("scope"), "customer_id", "product_id", "purchases"))
    overall = per.groupBy("product_id").agg(F.sum("purchases").alias("purchases"))
    best = overall.agg(F.max("purchases").alias("_m"))
    top_o = (overall.crossJoin(best).filter(F.col("purchases") == F.col("_m"))
             .select(F.lit("overall").alias("scope"), F.lit(None).cast(sales.schema["customer_id"].dataType)
                     .alias("customer_id"), "product_id", "purchases"))
    return top_o.unionByName(top_c).join(menu.select("product_id", "product_name"), "product_id") \
        .select("scope", "customer_id", "product_id", "product_name", "purchases")


def around_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member: items on the first day strictly after joining and on the
    last day strictly before, and the items and spend before joining."""
    s = priced(sales, menu).join(members, "customer_id")
    days = s.groupBy("customer_id").agg(
        F.min(F.when(F.col("order_date") > F.col("join_date"), F.col("order_date"))).alias("first_after"),
        F.max(F.when(F.col("order_date") < F.col("join_date"), F.col("order_date"))).alias("last_before"),
        count_when(F.col("order_date") < F.col("join_date")).alias("items_before"),
        F.round(F.sum(F.when(F.col("order_date") < F.col("join_date"), F.col("price"))), 2).alias("spend_before"))
    names = lambda day: (s.join(days.select("customer_id", day), "customer_id")
                         .filter(F.col("order_date") == F.col(day))
                         .groupBy("customer_id").agg(F.array_sort(F.collect_set("product_name")).alias("items")))
    return (days.join(names("first_after").withColumnRenamed("items", "first_items_after"), "customer_id", "left")
            .join(names("last_before").withColumnRenamed("items", "last_items_before"), "customer_id", "left")
            .select("customer_id", "first_after", F.concat_ws(", ", "first_items_after").alias("first_items_after"),
                    "last_before", F.concat_ws(", ", "last_items_before").alias("last_items_before"),
                    "items_before", F.coalesce("spend_before", F.lit(0.0)).alias("spend_before")))


def points(sales: DataFrame, menu: DataFrame, members: DataFrame, promo_product=None,
           promo_days: int = 7, include_pre_join: bool = True, until=None) -> DataFrame:
    """Ten points per unit spent, doubled for ``promo_product`` and doubled
    for everything in the first ``promo_days`` days of membership; the
    bonuses do not stack.  ``include_pre_join=False`` drops purchases made
    before joining; ``until`` drops purchases after that date."""
    s = priced(sales, menu).join(members, "customer_id", "left")
    if until is not None:
        s = s.filter(F.col("order_date") <= F.lit(until))
    in_promo = (F.col("order_date") >= F.col("join_date")) & (
        F.col("order_date") < F.date_add("join_date", promo_days))
    mult = F.when(F.coalesce(in_promo, F.lit(False)), 2).otherwise(1)
    if promo_product is not None:
        mult = F.greatest(mult, F.when(F.col("product_id") == promo_product, 2).otherwise(1))
    if not include_pre_join:
        s = s.filter(F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date")))
    return s.groupBy("customer_id").agg(F.round(F.sum(F.col("price") * 10 * mult), 2).alias("points"))


def member_ranking(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase with a member flag (from the join date, inclusive) and
    a rank of the member's purchases by date, NULL before joining.

    Ranks follow SQL RANK over the purchase date, computed on the
    per-(customer, day) table so a customer's window holds days, not
    purchases."""
    s = priced(sales, menu).join(members, "customer_id", "left")
    member = F.coalesce(F.col("order_date") >= F.col("join_date"), F.lit(False))
    s = s.withColumn("member", F.when(member, "Y").otherwise("N"))
    # rank with gaps as in SQL RANK: one plus the member purchases on earlier days
    per_day = (s.filter(F.col("member") == "Y").groupBy("customer_id", "order_date")
               .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_day.select("customer_id", "order_date",
                           (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int").alias("ranking"))
    return (s.join(ranks, ["customer_id", "order_date"], "left")
            .select("customer_id", "order_date", "product_name", "price", "member",
                    F.when(F.col("member") == "Y", F.col("ranking")).alias("ranking")))
