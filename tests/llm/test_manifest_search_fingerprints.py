"""Merkle proofs, ranked search and fingerprints against plain Python."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import fingerprints, manifest, ranked_search


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root of a list of digests and each leaf's siblings, from the leaf up."""
    proofs, below = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(k, min(k + 3, len(leaves))) for k in range(0, len(leaves), 3)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    proofs[leaf] += [leaves[k] for k in run if k != own]
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        leaves = [sha(*(leaves[k] for k in run)) for run in runs]
    return leaves[0], proofs


def test_proofs_equal_a_plain_tree(spark):
    draw = random.Random(1)
    sizes = {None: 5, "": 1, "é": 3, "b": 28, "a": 100, "B": 9, "z": 2}
    rows = [(i, s, draw.choice([None, "", "text é\n", "x" * 5000])) for i, s in enumerate(
        s for s, n in sizes.items() for _ in range(n))]
    draw.shuffle(rows)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {i: sha(field(i), field(s), field(t)) for i, s, t in rows}
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted(i for i, own, _ in rows if own == s) for s in sources}
    trees = {s: plain_tree([leaf[i] for i in members[s]]) for s in sources}
    root, above = plain_tree([trees[s][0] for s in sources])
    expected = {i: (leaf[i], trees[s][0], root, sha(*own, *upper)) for s, upper in zip(sources, above)
                for i, own in zip(members[s], trees[s][1])}
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, leaf string")
    proofs = manifest.prove_rows(docs, ["doc_id", "source", "text"], "doc_id", "source",
                                 carry={"changed": manifest.row_digest("doc_id", "source", F.lit("other"))})
    got = proofs.select("doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")),
                        manifest.fold(F.col("leaf"), F.col("path")), manifest.fold(F.col("changed"), F.col("path"))).collect()
    assert {r[0]: tuple(r)[1:5] for r in got} == expected
    assert len(got) == len(rows) and all(r[5] == root != r[6] for r in got)


def test_proofs_of_odd_tables(spark):
    docs = spark.createDataFrame([(7, "a", None), (7, "a", None), (None, "a", "x"), (7, "a", "y")],
                                 "doc_id long, source string, text string")
    prove = lambda rows: manifest.prove_rows(rows, ["doc_id", "text"], "doc_id", "source")
    folded = prove(docs).select("root", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert len(folded) == 4 and all(a == b for a, b in folded)
    one = prove(docs.limit(1)).first()
    assert one.leaf == one.subroot == one.root and one.path == []
    assert prove(docs.limit(0)).count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(docs, items, k):
    terms = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, terms(t)) for i, t in docs]
    n, length = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    out = []
    for item, text in items:
        scored = []
        for doc, words in held:
            score = 0
            for term in terms(text) if words else []:
                tf, df = words.count(term), sum(term in w for _, w in held)
                m = 100 - 25 + 25 * len(words) * n // length
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_ranking_equals_scoring_every_pair(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    draw = random.Random(2)
    line = lambda n: " ".join(draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(n))
    docs = [(i, line(draw.randint(0, 40))) for i in range(150)] + [(200 + i, "aa b É") for i in range(9)] + [
        (None, "aa b É"), (300, None), (301, " .\n"), (5, "AA b É")]
    items = [(i, line(draw.randint(1, 12))) for i in range(8)] + [(20, "b b É-b"), (None, "aa"), (21, None), (22, "zz"), (23, "")]
    table = spark.createDataFrame([(*d, "clash", 0) for d in docs], "doc_id long, text string, query string, score int")
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = ranked_search.search_documents(table.repartition(7), asked, k=6)
    key = lambda r: (str(r[0]), r[1])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain_ranking(docs, items, 6), key=key)
    assert ranked_search.search_documents(table.limit(0), asked.limit(1)).count() == 0


def test_cuts_follow_the_gear_hash_and_the_sizes():
    draw = random.Random(3)
    data = bytes(draw.choice(b"abcdefgh \n") for _ in range(20_000)) + b"a" * 1000
    hashes, own = fingerprints.gear_hashes(np.frombuffer(data, np.uint8)), 0
    for i, byte in enumerate(data):
        own = (own * 2 + int(fingerprints._gear[byte])) % (1 << 16)
        assert hashes[i] == own
    ends = fingerprints.cut(data)
    sizes = np.diff([0, *ends])
    assert ends[-1] == len(data) and all(fingerprints.LEAST <= s <= fingerprints.MOST for s in sizes[:-1])
    assert 40 < sizes.mean() < 90
    assert [fingerprints.cut(t) for t in (b"", b"a", b"a" * 16)] == [[], [1], [16]]


def test_fingerprints_survive_shifts(spark):
    draw = random.Random(4)
    line = lambda n: " ".join("w%d" % draw.randrange(10**6) for _ in range(n))
    base, other = line(600), line(600)
    texts = {0: base, 1: "new start " + base, 2: base[:2000] + other[:3000], 3: other, 4: base, 5: None, 6: "", 7: "short é"}
    docs = spark.createDataFrame([(*t, 1) for t in texts.items()], "doc_id long, text string, fingerprint int")
    found = fingerprints.fingerprint_documents(docs)
    first = found.where("doc_id = 0").select(F.col("fingerprint").alias("base"))
    share = {r[0]: r[1] for r in found.join(F.broadcast(first)).select(
        "doc_id", fingerprints.containment(F.col("base"), F.col("fingerprint"))).collect()}
    assert share[0] == share[4] == 1 and share[1] > 0.95
    assert abs(share[2] - 2000 / len(base)) < 0.05 and share[3] == share[5] == share[6] == share[7] == 0
    empty = found.where("doc_id IN (5, 6)").select(fingerprints.containment(F.col("fingerprint"), F.array().cast("array<bigint>")))
    assert [r[0] for r in empty.collect()] == [1.0, 1.0]
    text = found.where("doc_id = 7").select(fingerprints.as_text(F.col("fingerprint"))).first()[0]
    assert re.fullmatch("[0-9a-f]{1,16}", text)
