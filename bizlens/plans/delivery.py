"""Food-delivery operations: cleaning of raw order and runner records, order
volume, item modifications, preparation time, runner statistics, delivery
success, topping frequency and delivery profit.

Raw inputs, as delivered:

* ``customer_orders``: order_id, customer_id, pizza_id, exclusions, extras
  (comma-separated topping ids, with 'null', '' and NULL all meaning none),
  order_time timestamp;
* ``runner_orders``: order_id, runner_id, pickup_time (text, or a null
  spelling), distance (text such as '20km' or '13.4 km'), duration (text
  such as '32 minutes' or '25mins'), cancellation (text or a null spelling);
* ``pizza_names`` (pizza_id, pizza_name), ``pizza_recipes`` (pizza_id,
  toppings), ``pizza_toppings`` (topping_id, topping_name).

Cleaning turns every null spelling into NULL and the measures into
numbers; delivered means a distance above zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions import count_when, ratio_round, rnd

# spellings that mean "no value" in the raw records
NULL_SPELLINGS = ["", "null", "NULL", "NaN", "nan", "None"]


def null_if_missing(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.isin(*NULL_SPELLINGS), F.lit(None)).otherwise(t)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Order items with exclusions and extras as arrays of topping ids
    (empty when none)."""
    ids = lambda c: F.coalesce(F.filter(F.transform(F.split(null_if_missing(F.col(c)), ","),
                                                    lambda x: F.trim(x).try_cast("int")),
                                        lambda x: x.isNotNull()), F.array().cast("array<int>"))
    return orders.select("order_id", "customer_id", "pizza_id", ids("exclusions").alias("exclusions"),
                         ids("extras").alias("extras"), "order_time")


def clean_runner_orders(runs: DataFrame) -> DataFrame:
    """Runner records with pickup as a timestamp, distance in km and duration
    in minutes as numbers, and the cancellation reason or NULL."""
    num = lambda c: F.regexp_extract(null_if_missing(F.col(c)), r"^\s*([0-9]+(?:\.[0-9]+)?)", 1)
    return runs.select(
        "order_id", "runner_id",
        F.try_to_timestamp(null_if_missing(F.col("pickup_time"))).alias("pickup_time"),
        F.when(num("distance") != "", num("distance").cast("double")).alias("distance_km"),
        F.when(num("duration") != "", num("duration").cast("double")).alias("duration_min"),
        null_if_missing(F.col("cancellation")).alias("cancellation"))


def delivered(runs: DataFrame) -> Column:
    """Delivered means a distance above zero on the cleaned runner record."""
    return F.coalesce(runs["distance_km"] > 0, F.lit(False))


def order_volume(orders: DataFrame, runs: DataFrame, names: DataFrame) -> DataFrame:
    """Items ordered, distinct orders, deliveries per runner, delivered items
    per pizza, items per customer and pizza, and the largest delivery, as
    (metric, key, value) rows."""
    o, r = clean_orders(orders), clean_runner_orders(runs)
    ok = r.filter(delivered(r)).select("order_id", "runner_id")
    totals = orders.agg(F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"))
    rows = totals.select(F.inline(F.array(
        F.struct(F.lit("items_ordered").alias("metric"), F.lit("ALL").alias("key"), F.col("items").alias("value")),
        F.struct(F.lit("distinct_orders").alias("metric"), F.lit("ALL").alias("key"), F.col("orders").alias("value")))))
    per_runner = ok.groupBy("runner_id").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("deliveries_by_runner").alias("metric"), F.col("runner_id").cast("string").alias("key"), "value")
    d_items = o.join(ok, "order_id")
    per_pizza = d_items.join(names, "pizza_id").groupBy("pizza_name").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("delivered_by_pizza").alias("metric"), F.col("pizza_name").alias("key"), "value")
    per_cust = o.join(names, "pizza_id").groupBy("customer_id", "pizza_name").agg(
        F.count(F.lit(1)).alias("value")).select(
        F.lit("ordered_by_customer_pizza").alias("metric"),
        F.concat_ws("|", F.col("customer_id").cast("string"), "pizza_name").alias("key"), "value")
    largest = d_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n").alias("value")).select(
        F.lit("largest_delivery").alias("metric"), F.lit("ALL").alias("key"), "value")
    return rows.unionByName(per_runner).unionByName(per_pizza).unionByName(per_cust).unionByName(largest)


def modifications(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Per customer, delivered items with and without changes, and delivered
    items with both exclusions and extras."""
    o = clean_orders(orders)
    r = clean_runner_orders(runs)
    d = o.join(r.filter(delivered(r)).select("order_id"), "order_id")
    changed = (F.size("exclusions") > 0) | (F.size("extras") > 0)
    return d.groupBy("customer_id").agg(
        count_when(changed).alias("with_changes"), count_when(~changed).alias("without_changes"),
        count_when((F.size("exclusions") > 0) & (F.size("extras") > 0)).alias("with_both"))


def prep_time(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup, each order counted once (timestamps
    truncated to the minute), per runner and per items-per-order."""
    o = orders.groupBy("order_id").agg(F.min("order_time").alias("order_time"), F.count(F.lit(1)).alias("items"))
    r = clean_runner_orders(runs).filter(F.col("pickup_time").isNotNull())
    minutes = (F.unix_timestamp(F.date_trunc("minute", "pickup_time"))
               - F.unix_timestamp(F.date_trunc("minute", F.col("order_time").cast("timestamp")))) / 60
    j = o.join(r, "order_id").withColumn("prep_min", minutes)
    by_runner = j.groupBy(F.col("runner_id").cast("string").alias("key")).agg(
        rnd(F.avg("prep_min"), 2).alias("avg_prep_minutes"), F.count(F.lit(1)).alias("orders"))
    by_size = j.groupBy(F.col("items").cast("string").alias("key")).agg(
        rnd(F.avg("prep_min"), 2).alias("avg_prep_minutes"), F.count(F.lit(1)).alias("orders"))
    return (by_runner.select(F.lit("runner").alias("by"), "*")
            .unionByName(by_size.select(F.lit("items_per_order").alias("by"), "*")))


def runner_stats(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Per runner and order: distance, duration and speed in km/h; plus the
    customer's mean distance and the shortest and longest durations."""
    cleaned = clean_runner_orders(runs)
    r = cleaned.filter(delivered(cleaned))
    cust = orders.select("order_id", "customer_id").distinct()
    j = r.join(cust, "order_id")
    per_cust = j.groupBy("customer_id").agg(F.avg("distance_km").alias("customer_avg_km"))
    # sums of doubles depend on their order in the last digits, which must not decide how a mean such as 10.525 is rounded
    mean_km = rnd(rnd("customer_avg_km", 9), 2)
    ext = r.agg(F.min("duration_min").alias("shortest_min"), F.max("duration_min").alias("longest_min"))
    return (j.join(per_cust, "customer_id").crossJoin(ext).select(
        "runner_id", "order_id", "customer_id", "distance_km", "duration_min",
        rnd(F.try_divide(F.col("distance_km") * 60, F.col("duration_min")), 2).alias("speed_kmh"),
        mean_km.alias("customer_avg_km"), "shortest_min", "longest_min"))


def success_rate(runs: DataFrame) -> DataFrame:
    """Per runner, the percentage of assigned orders delivered."""
    r = clean_runner_orders(runs)
    return r.groupBy("runner_id").agg(F.count(F.lit(1)).alias("assigned"),
                                      count_when(delivered(r)).alias("delivered")) \
        .withColumn("success_pct", ratio_round("delivered", "assigned", 2, 100))


def ingredient_frequency(orders: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """How often each topping is used by recipes of ordered items, excluded
    and added as an extra."""
    o = clean_orders(orders)
    rec = recipes.select("pizza_id", F.transform(F.split("toppings", ","), lambda x: F.trim(x).cast("int"))
                         .alias("rt"))
    used = o.join(rec, "pizza_id").select(F.explode("rt").alias("topping_id"), F.lit("recipe").alias("role"))
    exc = o.select(F.explode("exclusions").alias("topping_id"), F.lit("excluded").alias("role"))
    ext = o.select(F.explode("extras").alias("topping_id"), F.lit("extra").alias("role"))
    return (used.unionByName(exc).unionByName(ext).groupBy("topping_id")
            .agg(count_when(F.col("role") == "recipe").alias("in_recipes"),
                 count_when(F.col("role") == "excluded").alias("excluded"),
                 count_when(F.col("role") == "extra").alias("extras"))
            .withColumn("net_uses", F.col("in_recipes") - F.col("excluded") + F.col("extras"))
            .join(toppings, "topping_id", "left"))


def revenue_and_pay(orders: DataFrame, runs: DataFrame, prices: DataFrame, ratings: DataFrame,
                    extra_price: float = 1.0, pay_per_km: float = 0.30) -> DataFrame:
    """Per delivered order: revenue from fixed pizza prices plus paid extras,
    its rating, the runner's pay per kilometre and the profit left."""
    o = clean_orders(orders).join(prices, "pizza_id")
    rev = o.groupBy("order_id").agg(F.sum(F.col("price") + F.size("extras") * extra_price).alias("revenue"))
    r = clean_runner_orders(runs)
    d = r.filter(delivered(r)).select("order_id", "runner_id", "distance_km")
    return (d.join(rev, "order_id").join(ratings, "order_id", "left").select(
        "order_id", "runner_id", "rating", rnd("revenue", 2).alias("revenue"),
        rnd(F.col("distance_km") * pay_per_km, 2).alias("runner_pay"),
        rnd(F.col("revenue") - F.col("distance_km") * pay_per_km, 2).alias("profit")))
