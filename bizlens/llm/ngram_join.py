"""Exact similarity join of texts on their word n-grams.

Two texts link when the Jaccard similarity of their sets of shingles (runs of
consecutive words) reaches a threshold.  Similar sets have similar sizes, so
sets are banded by size.  In a band, the universe of shingles is cut into
segments: two similar sets differ in so few shingles that, by the pigeonhole
principle, they agree on some segment exactly, or in one shingle only.  Each
set is therefore indexed by its segments, and where that is too little or too
unspecific, also by the segments with any one shingle left out.  What meets in
the index is compared exactly.

Groups of near copies meet in the index with everybody else of the group.
Each set follows only its rarest meetings, as few as the pigeonhole principle
allows.  The groups are joined to one component with a few comparisons each;
only what is still apart after that is compared in full, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from bizlens.llm.texts import settle, sized, unused_names, whole
from bizlens.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75               # least similarity: 100 * |A & B| >= 75 * |A | B|
CROWD = 50                 # sets expected to meet in a signature that holds only common wording
SIGNATURES_IN_A_BUCKET = 2_000_000
SIGNATURES_IN_A_ROW = 400_000
SHINGLES_IN_A_BLOCK = 8_000  # of a small family; blocks grow with its square root
SHINGLES_AT_ONCE = 4096
LINKS_IN_A_PART = 100_000
LINKING_ROUNDS = 2
PARTNERS_IN_A_ROUND = 4

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that sums of them identify their set."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number, and of its inverse, modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        powers = np.full(size, factor, _U)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def shingles_of(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.  A text with fewer
    words than a shingle has one, of all its words; without words, none."""
    data = np.frombuffer(text.translate(_LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, _U)
    up, down = _powers(max(1 << 17, 1 << len(data).bit_length()))
    total = np.zeros(len(data) + 1, _U)
    np.cumsum((data.astype(_U) + _U(1)) * up[:len(data)], out=total[1:])
    words = _mix((total[ends] - total[starts]) * down[starts])
    n = min(SHINGLE_WORDS, len(words))
    joined = np.full(len(words) - n + 1, n, _U)
    for k in range(n):
        joined = joined * _U(0xD6E8FEB86659FD93) + words[k:len(words) - n + 1 + k]
    return np.unique(_mix(joined))


def set_id(shingles: np.ndarray) -> int:
    """Number that identifies a set of shingles."""
    return int(_mix(np.atleast_1d(_mix(shingles).sum(dtype=_U)))[0].astype(np.int64))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the threshold."""
    small, large = sorted((len(a), len(b)))
    if 100 * small < PERCENT * large:
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= PERCENT * (small + large - shared)


def most_different(size: int, band: int) -> int:
    """Most shingles in which a set of ``size`` and a similar one can differ,
    when the larger of the two has 2^band to 2^(band + 1) - 1 shingles."""
    other = min((2 << band) - 1, 100 * size // PERCENT)
    return (size + other) * (100 - PERCENT) // (100 + PERCENT)


@lru_cache(maxsize=64)
def allocate(band: int) -> tuple[int, int]:
    """Segments for a band, and whether they are matched exactly (1) or up to
    one shingle (2): the cheaper way by the number of signatures and by how
    likely a signature holds nothing but wording that many texts share."""
    largest = (2 << band) - 1
    common = min(0.9, 12 / largest)  # a shared passage makes up about a dozen shingles
    exact = -(-2 * largest // 5)
    near = most_different(largest, band) // 2 + 1
    cost = {(exact, 1): exact * (1 + CROWD * common ** (largest / exact)),
            (near, 2): (near + largest) * (1 + CROWD * common ** max(1, largest / near - 1))}
    return min(cost, key=cost.get)


def signatures(shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    """Signatures of a set in a band, and by how many matches they exceed what
    the pigeonhole principle needs.

    A set whose shingles fall into too few segments also leaves out one
    shingle each, and if that is still too little, adds each shingle alone.
    Where the band is matched exactly, others lack such signatures, so this
    set can spare none of its matches: the excess is -1.
    """
    segments, effort = allocate(band)
    mixed = _mix(shingles)
    segment = ((shingles >> _U(32)) * _U(segments)) >> _U(32)  # grows with the sorted shingles
    first = np.flatnonzero(np.diff(segment, prepend=_U(segments + 1)))
    count = np.diff(first, append=len(shingles))
    salt = _mix(segment[first] + _U((band + 1) << 40))
    total = np.add.reduceat(mixed, first)
    out = [_mix(total + salt)]
    need = most_different(len(shingles), band) + 1
    slack = len(first) - need
    if effort == 2 or slack < 0:
        slack = int(np.minimum(count, 2).sum()) - need
        several = np.repeat(count > 1, count)
        out.append(_mix((np.repeat(total + salt, count) - mixed)[several]))
    if slack < 0:
        out.append(_mix(mixed + _U((band + 1) << 48)))
    return np.concatenate(out), slack if effort == 2 or len(out) == 1 else -1


def bands(size: int) -> list[int]:
    """Bands in which a set of ``size`` may meet a similar one."""
    own = size.bit_length() - 1
    return [own, own + 1] if 100 * size >= PERCENT * (2 << own) else [own]


_INDEX = "bucket int, signature binary, owner binary, node binary, band binary, slack binary"


def _index_rows(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Signatures of texts, packed into a row for each bucket."""
    for batch in batches:
        seen: set[int] = set()
        found: list[np.ndarray] = []
        owners: list[tuple[int, int, int]] = []
        waiting = 0
        for i, text in enumerate(batch.column(0).cast(pa.binary())):
            shingles = shingles_of(text.as_buffer().to_pybytes())
            node = set_id(shingles)
            if len(shingles) and node not in seen:
                seen.add(node)
                for band in bands(len(shingles)):
                    own, slack = signatures(shingles, band)
                    found.append(own)
                    waiting += len(own)
                    owners.append((node, band, slack))
            if found and (i == len(batch) - 1 or waiting > SIGNATURES_IN_A_ROW):
                yield _packed(found, owners, buckets)
                found, owners, waiting = [], [], 0


def _packed(found: list[np.ndarray], owners: list[tuple[int, int, int]], buckets: int) -> pa.RecordBatch:
    signature = np.concatenate(found)
    owner = np.repeat(np.arange(len(found), dtype=np.uint32), list(map(len, found)))
    bucket = (signature % _U(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    signature, owner, bucket = signature[order], owner[order], bucket[order]
    node, band, slack = (np.array(column, kind) for column, kind in zip(zip(*owners), (np.int64, np.int8, np.int32)))
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    rows = []
    for begin, end in zip(first, [*first[1:], len(bucket)]):
        used, place = np.unique(owner[begin:end], return_inverse=True)
        rows.append((int(bucket[begin]), signature[begin:end].tobytes(), place.astype(np.uint32).tobytes(),
                     node[used].tobytes(), band[used].tobytes(), slack[used].tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 0 else pa.binary())
                                       for i, c in enumerate(zip(*rows))], [c.split()[0] for c in _INDEX.split(", ")])


_MEETINGS = "run long, node long, band int, slack int, matches int, crowd int"


def _meetings(rows: pa.Table) -> pa.Table:
    """Sets that share a signature in one bucket of the index.

    ``run`` stands for the group of sets that meet, ``matches`` for the most
    matches of segments that their shared signatures can amount to, and
    ``crowd`` for the number of sets in the group.
    """
    column = lambda name, kind: [np.frombuffer(v.as_buffer(), kind) for v in rows.column(name)]
    sizes = list(map(len, column("node", np.int64)))
    shift = np.cumsum([0, *sizes[:-1]])
    owner = np.concatenate([o + s for o, s in zip(column("owner", np.uint32), shift)])
    signature = np.concatenate(column("signature", _U))
    node, band, slack = (np.concatenate(column(n, k)) for n, k in
                         (("node", np.int64), ("band", np.int8), ("slack", np.int32)))
    order = np.argsort(signature)
    signature = signature[order]
    alone = np.diff(signature, prepend=signature[0] + _U(1)) != 0
    alone &= np.append(alone[1:], True)
    signature, owner = signature[~alone], owner[order][~alone]
    order = np.lexsort((node[owner], signature))
    signature, owner = signature[order], owner[order]
    new = np.ones(len(signature), bool)
    new[1:] = (signature[1:] != signature[:-1]) | (node[owner[1:]] != node[owner[:-1]])
    signature, owner = signature[new], owner[new]
    first = np.flatnonzero(np.append(True, signature[1:] != signature[:-1])) if len(signature) else np.empty(0, int)
    count = np.diff(first, append=len(signature))
    members = np.add.reduceat(_mix(node[owner].astype(_U)), first) if len(first) else np.empty(0, _U)
    _, once, times = np.unique(members, return_index=True, return_counts=True)
    shared = np.zeros(len(first), np.int64)  # signatures with these members, noted at the first
    shared[once] = times
    shared[count < 2] = 0
    keep = np.repeat(shared > 0, count)
    per_row = lambda values: np.repeat(values, count)[keep]
    owner = owner[keep]
    effort = np.array([allocate(b)[1] for b in range(64)])[band[owner]]
    return pa.table({"run": per_row(members).astype(np.int64), "node": node[owner], "band": band[owner].astype(np.int32),
                     "slack": slack[owner], "matches": (per_row(shared) * effort).astype(np.int32),
                     "crowd": per_row(count).astype(np.int32)})


@F.arrow_udf(T.StructType().add("node", T.LongType()).add("size", T.LongType()))
def _describe(column: pa.Array) -> pa.Array:
    sets = [shingles_of(t.as_buffer().to_pybytes()) for t in column.cast(pa.binary())]
    return pa.array(({"node": set_id(s) if len(s) else None, "size": len(s)} for s in sets),
                    pa.struct([("node", pa.int64()), ("size", pa.int64())]))


@F.arrow_udf(T.StructType().add("node", T.LongType()).add("shingles", T.BinaryType()))
def _shingle_set(column: pa.Array) -> pa.Array:
    sets = (shingles_of(t.as_buffer().to_pybytes()) for t in column.cast(pa.binary()))
    return pa.array(({"node": set_id(s), "shingles": s.tobytes()} for s in sets),
                    pa.struct([("node", pa.int64()), ("shingles", pa.binary())]))


@F.arrow_udf(T.BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([similar(np.frombuffer(a.as_buffer(), _U), np.frombuffer(b.as_buffer(), _U))
                     for a, b in zip(left, right)], pa.bool_())


def shared_counts(left: list[np.ndarray], right: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    """How many of the shingles ``known`` each set on the left shares with each on the right."""
    total = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, len(known), SHINGLES_AT_ONCE):
        part = known[begin:begin + SHINGLES_AT_ONCE]
        held = []
        for sets in (left, right):
            table = np.zeros((len(sets), len(part)), np.float32)
            for row, own in zip(table, sets):
                own = own[np.searchsorted(own, part[0]):np.searchsorted(own, part[-1], "right")]
                place = np.searchsorted(part, own)
                row[place[part[place] == own]] = 1
            held.append(table)
        total += held[0] @ held[1].T
    return total


def _links_between(rows: pa.Table) -> pa.Table:
    """Links that join all components with similar sets in a block, and no more than needed for that."""
    sets, nodes, own = [], [], []
    for table in (rows.filter(rows["stray"]), rows.filter(pc.invert(rows["stray"]))):
        if not table.num_rows:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        sets.append([np.frombuffer(v.as_buffer(), _U) for v in table.column("shingles")])
        nodes.append(table.column("node").to_numpy())
        own.append(table.column("component").to_numpy())
    distinct = dict(zip(np.concatenate(nodes).tolist(), sets[0] + sets[1]))
    known, count = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
    shared = shared_counts(*sets, known[count > 1]).astype(np.int64)
    size = [np.array(list(map(len, s))) for s in sets]
    near = 100 * shared >= PERCENT * (size[0][:, None] + size[1][None, :] - shared)
    a, b = [], []
    root, theirs = own
    for i, row in enumerate(near):
        member = np.flatnonzero(row & (theirs != root[i]))
        joined, first = np.unique(theirs[member], return_index=True)
        if len(joined):
            a += [nodes[0][i]] * len(joined)
            b += nodes[1][member[first]].tolist()
            root, theirs = (np.where(np.isin(r, joined), root[i], r) for r in (root, theirs))
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): each linked node with the
    smallest node of its component.

    Every node is tied to the smallest neighbour of its neighbours, by turns
    seen from the larger and the smaller end, until nothing changes.  Nodes
    with many links are only ever aggregated, never collected.

    There are many small steps, and each task of a step leaves files behind.
    So the links are held in only as many parts as their number needs.
    """
    parts = links.count() // LINKS_IN_A_PART + 1
    once = lambda table: table.where("low < high").coalesce(parts).distinct().coalesce(parts)
    tied = settle(once(links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))))
    state = None
    while True:
        both = tied.unionByName(tied.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = both.groupBy("low").agg(F.least("low", F.min("high")).alias("root"))
        up = once(both.join(least, "low").where("high > low").select(F.col("root").alias("low"), "high"))
        least = up.groupBy("high").agg(F.min("low").alias("root"))
        down = up.join(least, "high").select(F.explode(F.array(F.struct("root", F.col("low").alias("node")),
                                                               F.struct("root", F.col("high").alias("node")))).alias("t"))
        tied = settle(once(down.select(F.col("t.root").alias("low"), F.col("t.node").alias("high"))))
        now = tied.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
        if now == state:
            return tied.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                tied.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct().coalesce(parts))
        state = now


def _candidates(docs: DataFrame, buckets: int) -> DataFrame:
    """Groups of sets that may be similar: rows (run, node).

    Similar sets agree on more segments than the slack of either.  So each set
    may leave out its most crowded meetings, as long as they amount to no more
    matches than its slack: of all meetings that two similar sets share, both
    keep the least crowded one.
    """
    index = docs.select(F.col("text").cast("binary")).mapInArrow(lambda b: _index_rows(b, buckets), _INDEX)
    met = index.groupBy("bucket").applyInArrow(_meetings, _MEETINGS)
    crowded_first = Window.partitionBy("node", "band").orderBy(F.desc("crowd"), "run")
    runs = settle(met.withColumn("passed", F.sum("matches").over(crowded_first)).where("passed > slack")
                  .select("run", "node").distinct())
    several = runs.groupBy("run").count().where("count > 1").select("run")
    return settle(runs.join(several, "run", "left_semi"))


def _label(runs: DataFrame, label: DataFrame | None) -> DataFrame:
    """Runs with the component that each node has so far."""
    if label is None:
        return runs.withColumn("component", F.col("node"))
    return runs.join(label, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _linked(runs: DataFrame, sets: DataFrame) -> DataFrame:
    """Components of all similar sets among those that meet in ``runs``."""
    label: DataFrame | None = None
    links: DataFrame | None = None
    other = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    for turn in range(LINKING_ROUNDS + 1):
        open_runs = _label(runs, label)
        hubs = [F.min(F.struct(F.xxhash64("node", F.lit(f"{turn}.{k}")).alias("order"), "node", "component"))
                for k in range(PARTNERS_IN_A_ROUND)]
        open_hubs = (open_runs.groupBy("run").agg(F.array(*hubs).alias("hubs"), F.min("component").alias("low"),
                                                  F.max("component").alias("high"))
                     .where("low < high").select("run", "hubs"))
        apart = settle(open_runs.join(open_hubs, "run"))
        if turn < LINKING_ROUNDS:  # each set is compared with the few hubs that it meets most often
            pairs = (apart.select("node", "component", F.posexplode("hubs").alias("k", "hub"))
                     .where("component != hub.component").groupBy(F.col("node").alias("a"), "k", F.col("hub.node").alias("b"))
                     .count().groupBy("a", "k").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
                     .select("a", "b").distinct())
            found = pairs.join(other("a"), "a").join(other("b"), "b").where(
                _similar("a_shingles", "b_shingles")).select("a", "b")
        else:
            found = _compare_apart(apart, sets)
        found = settle(found)
        links = found if links is None else links.unionByName(found)
        label = components(links)
    return label


def _compare_apart(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between sets that meet but are in different components.

    Sets that meet in runs with the same first hub are a family.  In a family,
    the strays, which are all sets outside its largest component, are compared
    with every member.  Both are dealt into blocks, whose number and size grow
    with the square root of the family."""
    members = settle(apart.select(F.col("hubs")[0]["node"].alias("family"), "node", "component").distinct())
    weight = sets.select("node", (F.length("shingles") / 8).alias("weight"))
    held = members.join(weight, "node").groupBy("family", "component").agg(F.sum("weight").alias("weight"))
    blocks = F.ceil(F.sqrt(F.sum("weight") / SHINGLES_IN_A_BLOCK)).cast("int")
    families = held.groupBy("family").agg(F.max(F.struct("weight", "component"))["component"].alias("main"),
                                          blocks.alias("blocks"), F.count("*").alias("parts")).where("parts > 1")
    placed = members.join(families, "family").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    strays = placed.where("component != main").select("family", "node", "component", F.lit(True).alias("stray"),
                                                      F.col("own").alias("i"), every.alias("j"))
    others = placed.select("family", "node", "component", F.lit(False).alias("stray"), every.alias("i"),
                           F.col("own").alias("j"))
    return strays.unionByName(others).join(sets, "node").groupBy("family", "i", "j").applyInArrow(
        _links_between, "a long, b long")


def _row_key(id_col: str | Column, text: str | Column) -> Column:
    """Number that tells rows apart that differ in id or text."""
    return F.xxhash64(id_col, whole(text))


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, key, number of shingles and component of every row of ``docs``; the
    component is NULL for texts without shingles."""
    texts = docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text"))
    key = _row_key("id", "text").alias("key")
    known = settle(texts.select("id", key, _describe(F.col("text").cast("binary")).alias("set"))
                   .select("id", "key", "set.*"))
    total = known.agg(F.sum("size")).first()[0] or 0
    runs = _candidates(texts, max(8, total // SIGNATURES_IN_A_BUCKET + 1))
    nodes = runs.select("node").distinct()
    chosen = settle(known.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("key").alias("key")))
    sets = settle(texts.select("text", key).join(sized(chosen.select("key").distinct()), "key", "left_semi")
                  .select(_shingle_set(F.col("text").cast("binary")).alias("set")).select("set.*")
                  .dropDuplicates(["node"]))
    label = _linked(runs, sets)
    return known.join(label, "node", "left").select("id", "key", "size", F.coalesce("component", "node").alias("component"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents connected by links between similar texts.

    Returns one row per row of ``docs``: the id, ``n_shingles``, and
    ``component_id``, the smallest id that can be reached by links, the row's
    own included.  NULL, empty and blank texts have no shingles and link with
    nothing.  Equal texts have equal sets and always link.  Rows that share an
    id, or have none, are compared each with its own text.  Other columns
    aren't read.
    """
    grouped = _grouped(docs, id_col, text_col)
    first = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("first_id"))
    return grouped.join(first, "component", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("first_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id
    (a NULL id last).  Rows that share an id are told apart by their text; of
    rows that are equal in both, one stays."""
    other_id, other_key = unused_names(docs, "other_id", "other_key")
    rows = settle(_grouped(docs, id_col, text_col).where("component IS NOT NULL").select("component", "id", "key"))
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "key")
    best = rows.groupBy("component").agg(F.min(order)["key"].alias("best"))
    judged = rows.join(best, "component").groupBy(F.col("id").alias(other_id), F.col("key").alias(other_key)).agg(
        F.max(F.col("key") == F.col("best")).alias("stays"), F.count("*").alias("rows"))
    judged = settle(judged.where("NOT stays OR rows > 1"))
    gone, repeated = (judged.where(w).select(other_id, other_key) for w in ("NOT stays", "stays"))
    same = docs[id_col].eqNullSafe(F.col(other_id)) & (_row_key(docs[id_col], docs[text_col]) == F.col(other_key))
    left = docs.join(sized(gone), same, "left_anti")
    if repeated.isEmpty():
        return left
    once = left.join(sized(repeated), same, "left_semi").dropDuplicates([id_col, text_col])
    return left.join(sized(repeated), same, "left_anti").unionByName(once)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and group of near duplicates of every document."""
    return similar_groups(read_table(spark, data_dir, "documents"))
