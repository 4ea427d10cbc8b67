"""Small relational building blocks used across the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_IN_A_PART = 250_000


def in_parts(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``keys`` into as many
    parts as keep each one small.

    Spark's own number of partitions is fixed, so sorts and hash tables of a
    task grow with the table.  Joins and groupings by ``keys`` that follow use
    these parts; counting a stored table only reads its footers.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_IN_A_PART)), *keys)


def distinct_by(df: DataFrame, key: str | list[str], cols: list[str] | None = None) -> DataFrame:
    """One row per ``key`` for tables whose rows sharing a key are copies.

    Only ``cols`` (plus the key) are carried, so the deduplicating shuffle
    moves no more columns than the analysis reads.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if cols is not None:
        df = df.select(*dict.fromkeys(keys + list(cols)))
    return df.dropDuplicates(keys)


def exact_once(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Collapse exact repeated rows, over ``cols`` when given.

    Pass only the columns the analysis needs when a narrower projection
    cannot merge rows that differ in the dropped columns' sense of
    "repeat"; otherwise the whole row is compared.
    """
    return (df.select(*cols) if cols else df).distinct()


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` is a global aggregate, so its size is one row by
    construction; it is broadcast and the join never multiplies rows.
    """
    return df.join(F.broadcast(one_row), how="cross")


def int_spine(spark: SparkSession, start: int, stop: int, name: str) -> DataFrame:
    """Integers ``start..stop`` inclusive as column ``name``."""
    return spark.range(start, stop + 1).select(F.col("id").cast("int").alias(name))


def month_spine(bounds: DataFrame, lo: str, hi: str, name: str = "month_start") -> DataFrame:
    """Every month start between the dates in the one-row ``bounds``."""
    return bounds.select(F.explode(F.sequence(F.col(lo), F.col(hi),
                                              F.expr("INTERVAL 1 MONTH"))).alias(name))
