"""Benchmark decontamination: which documents contain test passages?

A Wu-Manber search runs over the words of each text.  A table of word pairs
says how far the search may jump from each position; where it may not jump,
the pair selects the few test windows that end with it, and these are
compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.texts import kept_for_stage, settle, whole, words_of
from bizlens.sources.tables import read_table

WINDOW = 10
BLOCK_BYTES = 32 << 20

_TYPE = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"
_ARROW_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


class WindowSearch:
    """Wu-Manber tables for windows of one length."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.pair = min(2, length)  # words in a block
        self.jump: dict[bytes, int] = {}
        self.ending: dict[bytes, list[tuple[list[bytes], set[str]]]] = {}

    def add(self, window: list[bytes], item: str) -> None:
        for end in range(self.pair, self.length + 1):
            block = b" ".join(window[end - self.pair:end])
            self.jump[block] = min(self.jump.get(block, self.length), self.length - end)
        same = self.ending.setdefault(b" ".join(window[-self.pair:]), [])
        for words, items in same:
            if words == window:
                items.add(item)
                return
        same.append((window, {item}))

    def search(self, words: list[bytes]) -> list[tuple[int, set[str]]]:
        """Start and items of every window that occurs in ``words``."""
        found, size, jump = [], self.length, self.jump.get
        furthest, at, last = size - self.pair + 1, size - 1, len(words)
        while at < last:
            block = words[at - 1] + b" " + words[at] if self.pair == 2 else words[at]
            step = jump(block, furthest)
            if not step:
                start = at - size + 1
                found += [(start, items) for window, items in self.ending[block] if window == words[start:at + 1]]
                step = 1
            at += step
        return found


def build_searches(items: list[tuple[str, bytes]], window: int) -> list[WindowSearch]:
    """Tables for all windows of the items; an item with fewer words than a
    window is one window, an item without words none."""
    searches: dict[int, WindowSearch] = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        if size:
            search = searches.setdefault(size, WindowSearch(size))
            for start in range(len(words) - size + 1):
                search.add(words[start:start + size], item)
    return list(searches.values())


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Union of word ranges as disjoint ranges in order."""
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


class TestItems:
    """The test passages, ready to be searched for.

    They are searched for in blocks of about ``BLOCK_BYTES`` of text, one pass
    over the documents for each block.  The driver and the executors hold one
    block at a time, so the passages may outgrow their memory.
    """

    def __init__(self, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 window: int = WINDOW) -> None:
        self.window = window
        rows = items.select(F.col(id_col).cast("string").alias("item"), whole(text_col).cast("binary").alias("text"))
        self.blocks = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
        self.rows = settle(rows) if self.blocks > 1 else rows

    def search(self, docs: DataFrame, one_pass: Callable[[DataFrame, Callable[..., Column]], DataFrame]) -> DataFrame:
        """``docs`` after ``one_pass`` for each block, which gets the rows so
        far and a function of a text column (see ``_occurrences``)."""
        context = self.rows.sparkSession.sparkContext
        for k in range(self.blocks):
            part = self.rows.where(F.pmod(F.xxhash64("text"), F.lit(self.blocks)) == k)
            block = context.broadcast([(r.item, bytes(r.text)) for r in part.collect()])
            docs = one_pass(docs, _occurrences(block, self.window))
            if self.blocks > 1:
                docs = settle(docs)
                block.destroy()
        return docs


@kept_for_stage
def _searches(block: Broadcast, window: int) -> list[WindowSearch]:
    return build_searches(block.value, window)


def _occurrences(block: Broadcast, window: int) -> Callable[..., Column]:
    """Function of a text and of what earlier blocks found in it: a struct of
    the word count, the word ranges covered by test windows, and the sorted
    ids of the items that they come from."""

    @F.arrow_udf(_TYPE)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        def found(text: pa.Scalar, before: pa.Scalar) -> dict:
            words = words_of(text.as_buffer().to_pybytes())
            known = before.as_py() or {"spans": [], "items": []}
            spans, items = [(s["start"], s["end"]) for s in known["spans"]], set(known["items"])
            for table in _searches(block, window):
                for start, owners in table.search(words):
                    spans.append((start, start + table.length))
                    items |= owners
            return {"n_words": len(words), "spans": _merged(spans), "items": sorted(items - {None})}

        return pa.array(map(found, texts.cast(pa.binary()), earlier), _ARROW_TYPE)

    return lambda text, earlier=F.lit(None).cast(_TYPE): search(whole(text), earlier)


def find_test_passages(docs: DataFrame, tests: TestItems, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, n_words, spans and items.

    NULL and empty texts have no words and contain nothing; so does every
    document when there are no test items.  An item without an id counts as
    an occurrence but isn't listed.  Repeated rows are searched each on their
    own; other columns aren't read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(None).cast(_TYPE).alias("found"))
    found = tests.search(rows, lambda rows, occurrences: rows.withColumn("found", occurrences("text", F.col("found"))))
    return found.select(F.col("id").alias(id_col), "found.*")


def drop_contaminated(docs: DataFrame, tests: TestItems, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that contain a test window, columns unchanged.
    Rows with a NULL or empty text stay; so do all when there are no items."""
    return tests.search(docs, lambda rows, occurrences: rows.where(F.size(occurrences(text_col)["spans"]) == 0))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is test material, and of which items."""
    found = find_test_passages(read_table(spark, data_dir, "documents"),
                               TestItems(read_table(spark, data_dir, "benchmark")))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
