"""Exact and near duplicates against brute force on small, odd rows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bizlens.llm import exact_dedup, ngram_join

# extra columns carry names that the operators use inside
SCHEMA = "doc_id long, text string, kept string, node int"
CLASHING = "doc_id long, text string, other_id string, _other_id int, squeezed_text int, other_key int, digest int"


def squeeze(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(1)
    texts = [None, "", " \t", "a b", "ab", " a b ", "a b", "x" * 70 + "1", "x" * 70 + "2", "y " * 40000, "y" * 40000]
    out = [(i, t) for i, t in enumerate(texts)] + [(3, "a b"), (3, "a b"), (None, "ab"), (5, "other text"), (5, "a  b")]
    return out + [(100 + i, "hot copy" + " " * draw.randint(0, 3)) for i in range(60)]


def test_exact_groups(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    groups = {}
    for i, t in rows:
        groups.setdefault(squeeze(t), []).append((-len(t or ""), i is None, i or 0, i))
    got = exact_dedup.exact_duplicates(docs, digest_all=True).collect()
    expected = sorted((str(i), hashlib.sha256(squeeze(t).encode()).hexdigest(), str(min(groups[squeeze(t)])[3]),
                       len(groups[squeeze(t)])) for i, t in rows)
    assert sorted((str(r.doc_id), r.digest, str(r.keep_id), r.group_size) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(squeeze(r.text) for r in left.collect()) == sorted(groups)
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_extra_columns_may_have_any_name(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(i, t, "clash", i, i, i, i) for i, t in enumerate([text, text, text + " end", "other", None, ""])]
    docs = spark.createDataFrame([*rows, rows[0]], CLASHING)
    for drop, left in ((exact_dedup.drop_exact_duplicates, [0, 2, 3, 4]), (ngram_join.drop_near_duplicates, [0, 3, 4, 5])):
        kept = drop(docs)
        assert kept.columns == docs.columns
        assert sorted((r.doc_id, r._other_id, r.digest) for r in kept.collect()) == [(i, i, i) for i in left]


def test_only_texts_with_equal_length_and_beginning_are_hashed(spark):
    rows = [(i, f"{i:06d} text") for i in range(2000)] + [(5000, "000007 text "), (5001, "0000071 tex")]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in got.where("digest IS NOT NULL").collect()} == {7, 5000}


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def test_near_groups_equal_all_pairs(spark):
    draw = random.Random(2)
    word = lambda: "w%d" % draw.randint(0, 5000)
    shared = [word() for _ in range(16)]  # a passage that many texts hold
    texts = [None, "", " ", "One two", "one TWO", "one two three four five", "É é"]
    for size in (6, 9, 14, 30, 60, 150, 400):
        for _ in range(3):
            base = [word() for _ in range(size)] + shared
            for _ in range(12):
                copy = list(base)
                for _ in range(draw.randint(0, 1 + size // 25)):
                    copy[draw.randrange(len(copy))] = word()
                texts.append(" ".join(copy[:len(copy) - draw.choice([0, 0, 3])]))
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert ngram_join.drop_near_duplicates(docs).count() == len(set(root))
    assert ngram_join.similar_groups(docs.limit(0)).count() == 0


def test_few_links_are_held_in_few_parts(spark):
    links = spark.range(20).select(F.col("id").alias("a"), (F.col("id") + 2).alias("b")).repartition(6)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = ngram_join.components(links)
        assert found.rdd.getNumPartitions() <= 2
        assert sorted(map(tuple, found.collect())) == [(n, n % 2) for n in range(22)]
    finally:
        spark.conf.unset(setting)


def test_near_copies_with_shared_or_missing_ids(spark):
    draw = random.Random(6)
    text = lambda: " ".join("w%d" % draw.randrange(10**6) for _ in range(40))
    a, b, c = text(), text(), text()
    rows = [(1, a), (2, a + " end"), (2, b), (None, b + " end"), (None, c), (None, c + " end"), (None, c), (None, c + " end"),
            (None, None), (3, "")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    left = [(r.doc_id, r.text) for r in ngram_join.drop_near_duplicates(docs).collect()]
    assert len(left) == 5 and {(1, a), (2, b), (None, None), (3, "")} < set(left)
    assert sum((t or "").startswith(c) for _, t in left) == 1


def test_similar_sets_always_share_a_signature():
    draw = np.random.default_rng(4)
    for _ in range(1500):
        size = int(draw.integers(1, 400))
        a = np.unique(draw.integers(0, 2**63, size).astype(np.uint64))
        lost = int(draw.integers(0, len(a) // 4 + 1))
        b = np.unique(np.concatenate([a[lost:], draw.integers(0, 2**63, int(draw.integers(0, len(a) // 7 + 1))).astype(np.uint64)]))
        if ngram_join.similar(a, b):
            own = [{int(s) for band in ngram_join.bands(len(x)) for s in ngram_join.signatures(x, band)[0]} for x in (a, b)]
            assert own[0] & own[1]


def test_similar_sets_in_few_segments_meet(spark):
    # with these seeds, the 49 shingles of the longer text fall into unusually few segments
    for seed in (6202, 11569, 30488):
        draw = random.Random(seed)
        w = ["w%d" % draw.randrange(10**6) for _ in range(55)]
        texts = [" ".join(w[:53]), " ".join(w[:43] + w[53:])]
        assert ngram_join.similar(*(ngram_join.shingles_of(t.encode()) for t in texts))
        met = ngram_join._candidates(spark.createDataFrame([(t,) for t in texts], "text string"), 8)
        assert met.select("node").distinct().count() == 2


def test_block_comparison_joins_all_similar_components():
    draw = np.random.default_rng(8)
    base = draw.integers(0, 2**63, 140).astype(np.uint64)
    sets = []
    for _ in range(60):
        lost = int(draw.integers(0, 40))
        new = draw.integers(0, 2**63, lost).astype(np.uint64)
        sets.append(np.unique(np.concatenate([draw.permutation(base)[lost:], new])))
    rows = [(i, i, stray, s.tobytes()) for stray in (True, False) for i, s in enumerate(sets)]
    table = pa.table(dict(zip(["node", "component", "stray", "shingles"], map(list, zip(*rows)))))
    links = ngram_join._links_between(table).to_pylist()
    assert all(ngram_join.similar(sets[r["a"]], sets[r["b"]]) for r in links)

    def groups(pairs):
        root = list(range(len(sets)))
        for a, b in pairs:
            root = [root[a] if r == root[b] else r for r in root]
        return {frozenset(i for i, r in enumerate(root) if r == one) for one in root}

    every = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if ngram_join.similar(a, b)]
    assert 1 < len(groups(every)) < len(sets)
    assert groups((r["a"], r["b"]) for r in links) == groups(every)
    assert len(links) < len(sets)
