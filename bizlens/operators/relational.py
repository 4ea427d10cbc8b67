"""Relational building blocks shared by the analyses.

These are the kernels the domain reports are made of: lookups that never
add rows, as-of and interval joins, zero-filled grids, histograms and box
statistics, period-over-period change, rolling sums by calendar or by row,
week numbering schemes and top-per-group selection.  Each is written so
that no entity's rows meet in one task unless the result needs them there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.functions import rnd


# ---- sources and sinks ------------------------------------------------------
def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Header CSV with a declared schema; malformed fields become NULL
    instead of failing the job."""
    return spark.read.option("header", True).option("mode", "PERMISSIVE").schema(schema).csv(path)


def write_csv(df: DataFrame, path: str, cols: list[str]) -> None:
    """A result, clean or audit table as header CSV in a fixed column order."""
    df.select(*cols).write.mode("overwrite").option("header", True).csv(path)


def date_dim(spark: SparkSession, start, stop) -> DataFrame:
    """One row per month from ``start`` to ``stop``: month start, label
    ('Jan-26'), month number, quarter and fiscal year (April to March)."""
    months = spark.range(1).select(F.explode(F.sequence(
        F.trunc(F.lit(start), "month"), F.trunc(F.lit(stop), "month"), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    fy_start = F.when(F.month("month_start") >= 4, F.year("month_start")).otherwise(F.year("month_start") - 1)
    return months.select(
        "month_start", F.date_format("month_start", "MMM-yy").alias("month_label"),
        F.month("month_start").alias("month_num"), F.concat(F.lit("Q"), F.quarter("month_start")).alias("quarter"),
        F.concat(F.lit("FY"), F.substring(fy_start.cast("string"), 3, 2), F.lit("-"),
                 F.substring((fy_start + 1).cast("string"), 3, 2)).alias("fiscal_year"))


# ---- predicates and labels ----------------------------------------------------
def band(value: Column, edges: list[float], labels: list[str]) -> tuple[Column, Column]:
    """Half-open bands: ``labels[i]`` for edges[i] <= value < edges[i+1]
    (the last label is open-ended), with its ordinal for sorting, so no
    value falls between two bands."""
    assert len(labels) == len(edges)
    lab, pos = F.lit(None).cast("string"), F.lit(None).cast("int")
    for i, lo in enumerate(edges):
        lab = F.when(value >= lo, F.lit(labels[i])).otherwise(lab)
        pos = F.when(value >= lo, F.lit(i + 1)).otherwise(pos)
    return lab, pos


def optional_filter(df: DataFrame, col: str, value, all_value: str = "All") -> DataFrame:
    """Filter on ``col`` unless ``value`` is None or the 'All' selector."""
    return df if value is None or value == all_value else df.filter(F.col(col) == value)


def order_by_list(col: Column, labels: list[str]) -> Column:
    """Business order of categories: the 1-based position in ``labels``,
    unknown values last."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), col)
    return F.when(pos > 0, pos).otherwise(F.lit(len(labels) + 1))


def map_value(col: Column, mapping: dict, default=None) -> Column:
    """Dictionary lookup with a default."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[col], F.lit(default)) if default is not None else m[col]


def safe_divide(a: Column, b: Column, default=None) -> Column:
    """a / b, ``default`` (NULL) when b is 0 or NULL."""
    q = F.try_divide(a.cast("double"), b.cast("double"))
    return F.coalesce(q, F.lit(default)) if default is not None else q


# ---- joins ----------------------------------------------------------------------
def lookup(df: DataFrame, dim: DataFrame, key: str, cols: list[str], defaults: dict | None = None,
           order: list[str] | None = None) -> DataFrame:
    """Spreadsheet-style lookup: the first matching dimension row per key
    (by ``order``, then the looked-up values), never adding rows; missing
    keys get the per-column ``defaults``."""
    order = order or cols
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(c) for c in cols]
    best = dim.groupBy(key).agg(F.min(F.struct(*fields)).alias("_b"))
    picked = best.select(key, *[F.col("_b")[c].alias(c) for c in cols], F.lit(True).alias("_hit"))
    out = df.join(picked, key, "left")
    defaults = defaults or {}
    return out.select(*[F.col(c) for c in df.columns],
                      *[F.when(F.col("_hit").isNull(), F.lit(defaults.get(c))).otherwise(F.col(c)).alias(c)
                        if c in defaults else F.col(c) for c in cols])


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              carry: list[str], strict: bool = False, bucket: str = "month") -> DataFrame:
    """For every left row, the ``carry`` columns of the latest right row of
    the same key at or before (``strict``: strictly before) its time.

    Both sides are unioned and scanned in time order inside (key, bucket)
    partitions; the latest right row of earlier buckets arrives through a
    table with one row per (key, bucket).  No pair of rows is ever formed,
    and a key with many rows is spread over its buckets."""
    lcols = left.columns
    rstruct = F.struct(F.col(right_time).cast("timestamp").alias("_rt"), *[F.col(c) for c in carry])
    lstruct = F.struct(*[F.col(c) for c in lcols])
    r = right.select(F.col(key).alias("_k"), F.col(right_time).cast("timestamp").alias("_t"),
                     rstruct.alias("_r"), F.lit(None).cast(left.select(lstruct.alias("x")).schema["x"].dataType)
                     .alias("_l"), F.lit(1 if strict else 0).alias("_side"))
    l_ = left.select(F.col(key).alias("_k"), F.col(left_time).cast("timestamp").alias("_t"),
                     F.lit(None).cast(right.select(rstruct.alias("x")).schema["x"].dataType).alias("_r"),
                     lstruct.alias("_l"), F.lit(0 if strict else 1).alias("_side"))
    u = r.unionByName(l_).withColumn("_b", F.date_trunc(bucket, "_t"))
    # right rows sort before left rows at the same time unless strict
    w = Window.partitionBy("_k", "_b").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    inner = u.withColumn("_last", F.last("_r", ignorenulls=True).over(w)).filter(F.col("_l").isNotNull())
    per_bucket = u.groupBy("_k", "_b").agg(
        F.max_by("_r", F.when(F.col("_r").isNotNull(), F.col("_t"))).alias("_blast"))
    prev = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_k", "_b", F.last("_blast", ignorenulls=True).over(prev).alias("_prev"))
    hit = inner.join(carried, ["_k", "_b"], "left").withColumn("_m", F.coalesce("_last", "_prev"))
    return hit.select(*[F.col("_l")[c].alias(c) for c in lcols], *[F.col("_m")[c].alias(c) for c in carry])


def interval_join(events: DataFrame, ranges: DataFrame, ts: str, start: str, end: str,
                  max_broadcast_rows: int = 100_000) -> DataFrame:
    """Left join of events to the ranges whose [start, end] holds the event
    time.  Ranges are broadcast only when their counted size is within
    ``max_broadcast_rows``; beyond that both sides are keyed by day (each
    range exploded into the days it covers) and equi-joined."""
    cond = (F.col(ts) >= F.col(start)) & (F.col(ts) <= F.col(end))
    if ranges.count() <= max_broadcast_rows:
        return events.join(F.broadcast(ranges), cond, "left")
    days = ranges.withColumn("_range_day", F.explode(F.sequence(F.to_date(start), F.to_date(end))))
    return events.join(days, (F.to_date(ts) == F.col("_range_day")) & cond, "left").drop("_range_day")


def densify(df: DataFrame, dims: list[str], measures: list[str]) -> DataFrame:
    """Every combination of the dimensions' present values, with measures
    zero-filled where a combination has no row.  Meant for small
    dimensions: the grid is the product of their distinct values."""
    grid = df.select(dims[0]).distinct()
    for d in dims[1:]:
        grid = grid.crossJoin(F.broadcast(df.select(d).distinct()))
    return grid.join(df, dims, "left").select(*dims, *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in measures])


def stack(sources: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union by column name, tagging each row with its source; columns a
    source lacks are NULL."""
    out = None
    for name, df in sources.items():
        t = df.withColumn(tag, F.lit(name))
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


# ---- aggregates ---------------------------------------------------------------
def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequencies and shares (percent, 2 dp) of the values of ``col``."""
    g = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return g.withColumn("share_pct", rnd(F.col("n") * 100.0 / F.sum("n").over(Window.partitionBy()), 2))


def string_agg(df: DataFrame, keys: list[str], col: str, order: str, sep: str = ", ") -> DataFrame:
    """Ordered concatenation of ``col`` per group, skipping NULLs."""
    return df.filter(F.col(col).isNotNull()).groupBy(*keys).agg(
        F.concat_ws(sep, F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"),
                                                                        F.col(col).alias("v")))),
                                     lambda x: x["v"])).alias(col))


def describe(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, extremes and quartiles
    (approximate, within 0.01% of rank) per group."""
    g = df.groupBy(*(by or [])).agg(
        F.count(col).alias("count"), F.avg(col).alias("mean"), F.stddev_samp(col).alias("std"),
        F.min(col).alias("min"), F.max(col).alias("max"),
        F.percentile_approx(col, [0.25, 0.5, 0.75], 10000).alias("q"))
    return g.select(*(by or []), "count", "mean", "std", "min", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("p75"), "max")


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bins between the minimum and maximum, the last bin
    closed, zero-filled: bin_no, bin_lo, bin_hi, n."""
    v = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = (F.when(F.col("hi") == F.col("lo"), 1)
         .otherwise(F.least(F.floor((F.col("v") - F.col("lo")) / width) + 1, F.lit(bins)))).cast("int")
    counts = v.crossJoin(F.broadcast(stats)).groupBy(b.alias("bin_no")).agg(F.count(F.lit(1)).alias("n"))
    spine = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin_no")).crossJoin(stats)
    return spine.join(counts, "bin_no", "left").select(
        "bin_no", (F.col("lo") + (F.col("bin_no") - 1) * width).alias("bin_lo"),
        (F.col("lo") + F.col("bin_no") * width).alias("bin_hi"), F.coalesce("n", F.lit(0)).alias("n"))


def box_stats(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """Quartiles and the 1.5 x IQR whiskers (the most extreme values inside
    the fences) behind a box plot, per group; quartiles are approximate
    (0.01% of rank) so a group never gathers in one buffer."""
    q = df.groupBy(*by).agg(F.percentile_approx(col, [0.25, 0.5, 0.75], 10000).alias("q"))
    q = q.select(*by, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    j = df.join(q, by).withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr)
    inside = (F.col(col) >= F.col("_lo")) & (F.col(col) <= F.col("_hi"))
    return j.groupBy(*by, "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col(col))).alias("whisker_low"), F.max(F.when(inside, F.col(col))).alias("whisker_high"),
        F.count(F.when(~inside, 1)).alias("outliers"))


def two_level(df: DataFrame, inner_keys: list[str], outer_keys: list[str], inner, outer) -> DataFrame:
    """Aggregate of aggregates: ``inner`` per inner_keys, then ``outer``
    over those rows per outer_keys (for example the mean over customers of
    each customer's deposit count)."""
    return df.groupBy(*inner_keys).agg(inner).groupBy(*outer_keys).agg(outer)


# ---- windows and periods ---------------------------------------------------------
def share_of_total(df: DataFrame, measure: str, within: list[str] | None = None, digits: int = 2) -> DataFrame:
    """Each row's share (percent) of the total of its ``within`` group;
    meant for aggregated rows."""
    w = Window.partitionBy(*(within or []))
    return df.withColumn(f"{measure}_share_pct", rnd(F.col(measure) * 100.0 / F.sum(measure).over(w), digits))


def period_change(df: DataFrame, keys: list[str], period: str, measure: str, months: int = 1) -> DataFrame:
    """The measure of the calendar period ``months`` before (NULL when that
    period has no row, not the previous row), the difference and the
    relative change in percent (NULL when the prior value is 0)."""
    prev = df.select(*keys, F.add_months(period, months).alias(period), F.col(measure).alias(f"prev_{measure}"))
    j = df.join(prev, keys + [period], "left")
    p = F.col(f"prev_{measure}")
    return j.withColumn(f"{measure}_change", F.col(measure) - p).withColumn(
        f"{measure}_change_pct", F.try_divide((F.col(measure) - p) * 100.0, p.cast("double")))


def rolling_sum(df: DataFrame, keys: list[str], date_col: str, measure: str, n: int,
                frame: str = "calendar") -> DataFrame:
    """Sum of ``measure`` over the last ``n`` calendar days (``frame=
    'calendar'``; missing days add nothing) or the last ``n`` rows
    (``frame='rows'``), for per-(key, day) rows.  The calendar frame fans
    each day out to the days it covers and aggregates, so it needs no
    window at all."""
    name = f"rolling_{measure}"
    if frame == "rows":
        w = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(-(n - 1), 0)
        return df.withColumn(name, F.sum(measure).over(w))
    spread = (df.select(*keys, date_col, measure, F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k"))
              .groupBy(*keys, F.date_add(date_col, F.col("_k")).alias(date_col))
              .agg(F.sum(measure).alias(name)))
    return df.join(spread, keys + [date_col], "left")


def top_per_group(df: DataFrame, keys: list[str], by: str, descending: bool = True) -> DataFrame:
    """The rows holding the best ``by`` within each group, ties kept.  The
    best value per group is an aggregate joined back, not a window over the
    group's rows."""
    best = df.groupBy(*keys).agg((F.max(by) if descending else F.min(by)).alias("_best"))
    return df.join(best, keys).filter(F.col(by) == F.col("_best")).drop("_best")


# ---- dates -------------------------------------------------------------------------
def week(col: Column, scheme: str = "iso", anchor=None) -> Column:
    """Week of a date under one of four schemes: 'iso' (ISO week number),
    'sunday' (Sunday-start week of the year, week 1 holding 1 January),
    'monday_date' (the Monday on or before the date) and 'anchored'
    (7-day bins counted from ``anchor``, 1-based)."""
    if scheme == "iso":
        return F.weekofyear(col)
    if scheme == "sunday":
        jan1 = F.make_date(F.year(col), F.lit(1), F.lit(1))
        return (F.floor((F.dayofyear(col) + F.dayofweek(jan1) - 2) / 7) + 1).cast("int")
    if scheme == "monday_date":
        return F.to_date(F.date_trunc("week", col))
    if scheme == "anchored":
        return (F.floor(F.datediff(col, F.lit(anchor)) / 7) + 1).cast("int")
    raise ValueError(f"unknown week scheme {scheme!r}")


def minutes_between(start: Column, end: Column, boundaries: bool = True) -> Column:
    """Minutes from ``start`` to ``end``.  With ``boundaries`` both times
    are truncated to the minute first, counting minute boundaries crossed
    (as SQL Server's DATEDIFF does); otherwise the exact elapsed minutes."""
    if boundaries:
        start, end = F.date_trunc("minute", start), F.date_trunc("minute", end)
    return (F.unix_timestamp(end) - F.unix_timestamp(start)) / 60.0
