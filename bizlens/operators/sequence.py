"""Ordered-sequence operators that stay safe when one entity is huge.

A plain ``Window.partitionBy(entity)`` sends every row of an entity to one
task.  When one sender, user or customer holds a large share of all rows,
that task sorts a large share of the data alone.  The operators here split
each entity's sequence into buckets along the order (for example days),
work inside ``(entity, bucket)`` partitions, and stitch bucket edges
together through a table with one row per bucket, whose size per entity is
bounded by the number of buckets, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbors(df: DataFrame, key: str | list[str], order_cols: list[str],
                   carry: list[str], bucket: Column, next_prefix: str | None = "next_",
                   prev_prefix: str | None = None, position: str | None = None) -> DataFrame:
    """Attach the following and/or preceding row's ``carry`` columns and the
    1-based position of every row within its entity.

    Rows are ordered within ``key`` by ``order_cols`` ascending, which must
    make the order total.  ``bucket`` must be non-decreasing along that
    order.  Neighbour columns are named ``prefix + c`` and are NULL at the
    ends of an entity's sequence.
    """
    keys = [key] if isinstance(key, str) else list(key)
    b = "_bucket"
    fields = list(dict.fromkeys(order_cols + carry))
    row = F.struct(*[F.col(c) for c in fields])
    base = df.withColumn(b, bucket).withColumn("_row", row)
    inner = Window.partitionBy(*keys, b).orderBy(*order_cols)
    step = base
    if next_prefix is not None:
        step = step.withColumn("_next", F.lead("_row").over(inner))
    if prev_prefix is not None:
        step = step.withColumn("_prev", F.lag("_row").over(inner))
    if position is not None:
        step = step.withColumn("_pos", F.row_number().over(inner))

    # one row per (entity, bucket): its first and last row and its size,
    # then the neighbouring buckets' edges and the rows before it
    edges = base.groupBy(*keys, b).agg(F.min("_row").alias("_first"),
                                       F.max("_row").alias("_last"),
                                       F.count(F.lit(1)).alias("_n"))
    over = Window.partitionBy(*keys).orderBy(b)
    bridge = edges.select(
        *keys, b,
        F.lead("_first").over(over).alias("_bnext"),
        F.lag("_last").over(over).alias("_bprev"),
        (F.sum("_n").over(over.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    out = step.join(bridge, keys + [b], "left")
    cols = [F.col(c) for c in df.columns]
    if next_prefix is not None:
        nxt = F.coalesce(F.col("_next"), F.col("_bnext"))
        cols += [nxt[c].alias(next_prefix + c) for c in carry]
    if prev_prefix is not None:
        prv = F.coalesce(F.col("_prev"), F.col("_bprev"))
        cols += [prv[c].alias(prev_prefix + c) for c in carry]
    if position is not None:
        cols.append((F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos")).cast("int").alias(position))
    return out.select(*cols)


def with_next_row(df: DataFrame, key: str | list[str], order_cols: list[str],
                  carry: list[str], bucket: Column, prefix: str = "next_") -> DataFrame:
    """Attach the following row's ``carry`` columns (see :func:`with_neighbors`)."""
    return with_neighbors(df, key, order_cols, carry, bucket, next_prefix=prefix)
