"""Even shards by histogram sort.

Rows are ordered by a key made of their text's hash and, below it, of their
id, so equal texts lie side by side while a text with very many copies can
still be cut.  The boundaries between shards are found without sorting: the
exact number of bytes below a set of candidate boundaries is counted over all
partitions, and the candidates are refined around each target until every
boundary is within tolerance.  Only then are the rows exchanged, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.texts import settle, whole
from bizlens.operators.basics import with_scalars
from bizlens.sources.tables import read_table

PROBE_BITS = 12        # candidate boundaries in an interval: 2 to this power
KEY_BITS = 60
ID_BITS = 20           # low bits of the key that come from the id
ROWS_IN_A_BLOCK = 20_000


def shard_key(text: Column, row_id: Column) -> Column:
    """Key in 0 to 2^60 - 1: high bits from the text, low bits from the id."""
    high = F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS + ID_BITS)
    return F.shiftleft(high, ID_BITS) + F.shiftrightunsigned(F.xxhash64(row_id), 64 - ID_BITS)


def find_splitters(rows: DataFrame, shards: int, tolerance: float = 0.002) -> list[int]:
    """Boundaries on ``key`` that cut ``rows`` (key, size) into ``shards``
    parts of near equal size: part i holds the keys from boundary i - 1 up to,
    not including, boundary i.

    Each boundary misses its target by at most ``tolerance`` of a shard's
    size, unless the rows of a single key are larger than that.  The driver
    holds one count for each candidate, at most (shards - 1) * 2^PROBE_BITS.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    targets = {i: total * i / shards for i in range(1, shards)}
    allowed = tolerance * total / shards
    splitters: dict[int, int] = {}
    open_at: dict[int, tuple[int, list[int]]] = {0: (0, list(targets))}  # interval start: bytes below, its targets
    width = KEY_BITS
    while open_at:
        shift = max(0, width - PROBE_BITS)
        inside = rows.where(F.shiftright("key", width).isin([start >> width for start in open_at]))
        counts: dict[int, list[tuple[int, int]]] = {}
        for probe, size in inside.groupBy(F.shiftright("key", shift)).agg(F.sum("size")).collect():
            counts.setdefault(probe << shift >> width << width, []).append((probe << shift, size))
        narrower: dict[int, tuple[int, list[int]]] = {}
        for start, (below, wanted) in open_at.items():
            probes = sorted(counts.get(start, []))
            for i in wanted:
                at = below
                for lower, size in probes:
                    if at + size >= targets[i]:
                        break
                    at += size
                else:
                    lower, size = start + (1 << width), 0
                upper = lower + (1 << shift)
                miss = min((targets[i] - at, lower), (at + size - targets[i], upper))
                if miss[0] <= allowed or shift == 0:
                    splitters[i] = miss[1]
                else:
                    narrower.setdefault(lower, (at, []))[1].append(i)
        open_at, width = narrower, shift
    return [splitters[i] for i in range(1, shards)]


def shard_of(key: Column, splitters: list[int]) -> Column:
    """Number of the shard that a key belongs to."""
    return sum(((key >= s).cast("int") for s in splitters), F.lit(0))


def shard_rows(rows: DataFrame, shards: int, tolerance: float = 0.002) -> DataFrame:
    """Deal ``rows`` into ``shards`` of near equal total ``size``.

    ``rows`` needs the columns ``key`` (see ``shard_key``) and ``size``; all
    its columns are returned with ``shard`` and ``slot``, the row's place in
    its shard, without gaps from 0.  Rows of one key stay together.  An empty
    table gives an empty result.
    """
    rows = settle(rows)
    placed = rows.withColumn("shard", shard_of(F.col("key"), find_splitters(rows, shards, tolerance)))
    # places are numbered in blocks of a shard, so that no task sorts a whole shard
    spread = F.xxhash64("key", F.col("size"))
    blocks = rows.agg((1 + F.count("*") / F.lit(shards * ROWS_IN_A_BLOCK)).cast("long").alias("blocks"))
    placed = with_scalars(placed, blocks).withColumn("block", F.pmod(spread, "blocks")).drop("blocks")
    sizes = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "block").orderBy("key", "size")
    return (placed.withColumn("place", F.row_number().over(within)).join(offsets, ["shard", "block"])
            .withColumn("slot", F.col("offset") + F.col("place") - 1).drop("block", "place", "offset"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard and place of every document; a document's size is its text's
    length in bytes plus one.  NULL texts count as no bytes."""
    text = whole("text")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_key(text, F.coalesce("doc_id", F.lit(-1))).alias("key"))
    return shard_rows(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
