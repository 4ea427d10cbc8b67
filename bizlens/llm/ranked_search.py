"""Ranked lexical search with the roles reversed.

There are few queries and very many documents.  So the index is made of the
queries: it leads from a term to the queries that hold it.  Documents stream
through it once; their term counts give each query's score, and every task
keeps the best documents of each query in a heap of fixed size.  At the end
the heaps are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.texts import settle, whole, words_of
from bizlens.sources.tables import read_table

BLOCK_BYTES = 16 << 20     # of query text in an index
HEAPS_IN_A_GROUP = 256     # merged at once
_DOCUMENTS, _TERMS = -1, -2


class QueryIndex:
    """Terms of a block of queries, and which queries hold each how often."""

    def __init__(self, queries: list[tuple[object, bytes]]) -> None:
        self.ids = [query for query, _ in queries]
        held: dict[bytes, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(queries):
            for term, times in Counter(words_of(text)).items():
                held.setdefault(term, []).append((number, times))
        self.terms = {term: k for k, term in enumerate(held)}
        # the queries of all terms one after the other, with each term's first place and number
        self.queries, self.times = (np.array([p[i] for postings in held.values() for p in postings], np.int64) for i in (0, 1))
        self.size = np.array([len(postings) for postings in held.values()], np.int64)
        self.first = np.cumsum(self.size) - self.size
        self.documents = self.length = 0

    def weigh(self, documents: int, length: int, holding: dict[int, int]) -> None:
        """Weigh the terms: rare ones say more.  ``holding`` has the number of
        documents that hold each term."""
        self.documents, self.length = documents, length
        rarity = [(2 * documents + 2) / (2 * holding.get(k, 0) + 1) for k in range(len(self.terms))]
        self.weights = self.times * np.repeat(np.array([math.floor(1000 * math.log(r)) for r in rarity], np.int64), self.size)

    def scores(self, words: list[bytes]) -> np.ndarray | None:
        """Score of a document for each query; None if it holds no term."""
        counts = Counter(map(self.terms.get, words))
        counts.pop(None, None)
        if not counts:
            return None
        penalty = 12 * (75 + 25 * len(words) * self.documents // self.length)  # long documents repeat terms
        terms, times = (np.fromiter(values, np.int64, len(counts)) for values in (counts.keys(), counts.values()))
        size = self.size[terms]
        ends = np.cumsum(size)
        places = np.arange(ends[-1]) + np.repeat(self.first[terms] - ends + size, size)
        out = np.zeros(len(self.ids), np.int64)
        np.add.at(out, self.queries[places], self.weights[places] * np.repeat(10**9 * times // (1000 * times + penalty), size))
        return out


def _count(batches: Iterator[pa.RecordBatch], index: Broadcast) -> Iterator[pa.RecordBatch]:
    """Documents, terms with repeats, and documents that hold each indexed term."""
    terms, totals = index.value.terms, Counter()
    for batch in batches:
        for text in batch.column("text").cast(pa.binary()):
            words = words_of(text.as_buffer().to_pybytes())
            if words:
                totals[_DOCUMENTS] += 1
                totals[_TERMS] += len(words)
                totals.update(map(terms.get, set(words)))
    totals.pop(None, None)
    yield pa.RecordBatch.from_pydict({"term": pa.array(list(totals), pa.int32()), "n": pa.array(list(totals.values()), pa.int64())})


def _search(batches: Iterator[pa.RecordBatch], index: Broadcast, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of each query in these batches."""
    queries = index.value
    heaps: list[list[tuple[int, bool, int]]] = [[] for _ in queries.ids]
    least = np.ones(len(heaps), np.int64)  # what a document must score to enter a heap
    for batch in batches:
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary())):
            scores = queries.scores(words_of(text.as_buffer().to_pybytes()))
            if scores is None:
                continue
            for q in np.flatnonzero(scores >= least).tolist():
                found = int(scores[q]), doc is not None, -(doc or 0)  # of equal scores the smallest id is best
                if len(heaps[q]) < k:
                    heappush(heaps[q], found)
                else:
                    heappushpop(heaps[q], found)
                if len(heaps[q]) == k:
                    least[q] = heaps[q][0][0]
    rows = [(q, -doc if known else None, score) for q, heap in enumerate(heaps) for score, known, doc in heap]
    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
        zip(*rows) if rows else ([], [], []), (pa.int32(), pa.int64(), pa.int64()))], ["query", "id", "score"])


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query with their ``rank``.  Heaps are merged in
    groups first, so no task sees the heaps of all others."""
    best_first = [F.desc("score"), F.asc_nulls_last("id")]
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first))
    some = found.withColumn("rank", rank("query", "heaps")).where(F.col("rank") <= k)
    return some.withColumn("rank", rank("query")).where(F.col("rank") <= k)


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: the query's id, rank (from 1),
    the document's id, which must be an integer, and score.

    A term counts more the fewer documents hold it, and less the longer the
    document is.  Documents that share no term with a query aren't listed, so
    a query without terms (NULL, empty) has no rows, and neither has any query
    of an empty collection.  Equal scores rank by ascending id, a missing id
    last.  Repeated documents are listed each; queries that share an id are
    answered each.  Other columns of both tables aren't read.

    Queries are indexed in blocks of about ``BLOCK_BYTES`` of text, one at a
    time.  Each block reads the documents twice: to count, then to score.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).cast("long").alias("id"), whole(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), whole(query_text_col).cast("binary").alias("text"))
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    asked = settle(asked.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks))))
    answers = None
    for block in range(blocks):
        part = asked.where(F.col("block") == block).select("id", "text")
        index = QueryIndex([(r.id, bytes(r.text)) for r in part.collect()])
        sent = context.broadcast(index)
        counts = {r.term: r.n for r in rows.mapInArrow(lambda batches: _count(batches, sent), "term int, n long")
                  .groupBy("term").agg(F.sum("n").alias("n")).collect()}
        sent.destroy()
        index.weigh(counts.get(_DOCUMENTS, 0), counts.get(_TERMS, 0), counts)
        sent = context.broadcast(index)
        heaps = (rows.mapInArrow(lambda batches: _search(batches, sent, k), "query int, id long, score long")
                 .withColumn("heaps", F.floor(F.spark_partition_id() / HEAPS_IN_A_GROUP)))
        ids = docs.sparkSession.createDataFrame(list(enumerate(index.ids)), f"query int, asked {part.schema['id'].dataType.simpleString()}")
        found = settle(_merged(heaps, k).join(F.broadcast(ids), "query").select(
            F.col("asked").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))
        sent.destroy()
        answers = found if answers is None else answers.unionByName(found)
    return answers


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that come closest to each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
