"""Look-ups by time in ranges that may overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def disjoint_pieces(ranges: DataFrame, start: str, end: str, carry: list[str]) -> DataFrame:
    """Ranges [``start``, ``end``] of timestamps cut at every boundary and at
    midnight, so that no two pieces share a moment.

    Each piece (day, piece_from, piece_until exclusive) has the ``carry``
    columns of the range that wins there: the one that began last, then the
    one that ends last.  Only ranges that touch one day are ever compared."""
    until = F.col(end) + F.expr("INTERVAL 1 MICROSECOND")  # ends are part of their range
    days = ranges.select(F.col(start).alias("from"), until.alias("until"), F.struct(*carry).alias("row"),
                         F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("day"))
    held = days.where(F.col("from") < F.col("until")).groupBy("day").agg(
        F.collect_list(F.struct("from", "until", "row")).alias("ranges"))
    midnight = F.col("day").cast("timestamp_ntz")
    tomorrow = F.date_add("day", 1).cast("timestamp_ntz")
    edges = F.array_sort(F.array_distinct(F.transform(
        F.concat("ranges.from", "ranges.until"), lambda t: F.greatest(F.least(t, tomorrow), midnight))))
    cut = held.withColumn("edges", edges).select("day", "ranges", F.posexplode("edges").alias("at", "piece_from"), "edges")
    winner = F.array_max(F.filter("ranges", lambda r: (r["from"] <= F.col("piece_from")) & (r["until"] > F.col("piece_from"))))
    return (cut.where(F.col("at") < F.size("edges") - 1)
            .select("day", "piece_from", F.get("edges", F.col("at") + 1).alias("piece_until"), winner.alias("winner"))
            .where("winner IS NOT NULL").select("day", "piece_from", "piece_until", *(F.col(f"winner.row.{c}").alias(c) for c in carry)))


def at_time(facts: DataFrame, time: str, pieces: DataFrame) -> DataFrame:
    """Every row of ``facts`` with the carried columns of the piece (see
    ``disjoint_pieces``) that holds its ``time``, NULL where none does."""
    moment: Column = facts[time]
    held = (F.to_date(moment) == pieces["day"]) & (moment >= pieces["piece_from"]) & (moment < pieces["piece_until"])
    return facts.join(pieces, held, "left").drop("day", "piece_from", "piece_until")
