"""Building blocks against brute-force Python computations on small,
made-up rows (including NULLs and ties)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bizlens.operators import relational as rel

D = dt.date


def test_lookup_first_match_never_adds_rows(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "zz"), (4, None)], "id int, k string")
    dim = spark.createDataFrame([("a", "High", 5), ("a", "Low", 1), ("b", "Medium", 2)], "k string, risk string, age int")
    got = {r.id: (r.risk, r.age) for r in rel.lookup(facts, dim, "k", ["risk", "age"], {"risk": "Not Found"},
                                                     order=["age"]).collect()}
    assert got == {1: ("Low", 1), 2: ("Medium", 2), 3: ("Not Found", None), 4: ("Not Found", None)}


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_brute_force(spark, strict):
    rnd_ = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    lefts = [(i, rnd_.choice("xyz"), base + dt.timedelta(days=rnd_.randint(0, 120))) for i in range(60)]
    rights = [(rnd_.choice("xyz"), base + dt.timedelta(days=rnd_.randint(0, 120)), j) for j in range(40)]
    rights.append(("x", lefts[0][2], 999))  # a right row at exactly a left time
    L = spark.createDataFrame(lefts, "id int, k string, t timestamp")
    R = spark.createDataFrame(rights, "k string, rt timestamp, val int")
    got = {r.id: r.val for r in rel.asof_join(L, R, "k", "t", "rt", ["val"], strict=strict).collect()}
    for i, k, t in lefts:
        cands = [(rt, v) for kk, rt, v in rights if kk == k and (rt < t if strict else rt <= t)]
        want = max(cands)[1] if cands else None
        if cands:
            latest = max(c[0] for c in cands)
            assert got[i] in {v for rt, v in cands if rt == latest}
        else:
            assert got[i] is None


@pytest.mark.parametrize("limit", [100_000, 0])
def test_interval_join_both_paths(spark, limit):
    ev = spark.createDataFrame([(1, dt.datetime(2024, 1, 5, 10)), (2, dt.datetime(2024, 2, 1)),
                                (3, dt.datetime(2024, 3, 9)), (4, dt.datetime(2024, 2, 1, 20))],
                               "id int, ts timestamp")
    rg = spark.createDataFrame([("jan", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31, 23, 59)),
                                ("feb1", dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 1))],
                               "campaign string, start timestamp, end timestamp")
    got = {r.id: r.campaign for r in rel.interval_join(ev, rg, "ts", "start", "end", limit).collect()}
    assert got == {1: "jan", 2: "feb1", 3: None, 4: None}


def test_densify_and_histogram(spark):
    df = spark.createDataFrame([("a", "P1", 3), ("b", "P2", 1)], "c string, p string, n int")
    got = {(r.c, r.p): r.n for r in rel.densify(df, ["c", "p"], ["n"]).collect()}
    assert got == {("a", "P1"): 3, ("a", "P2"): 0, ("b", "P1"): 0, ("b", "P2"): 1}
    h = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 4, 10]], "v double")
    rows = rel.histogram(h, "v", 5).orderBy("bin_no").collect()
    assert [r.n for r in rows] == [2, 2, 1, 0, 1] and rows[-1].bin_hi == 10.0


def test_box_stats_whiskers(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, v double")
    r = rel.box_stats(df, "v", ["g"]).collect()[0]
    assert (r.q1, r.median, r.q3) == (3.0, 5.0, 7.0)
    assert (r.whisker_low, r.whisker_high, r.outliers) == (1.0, 8.0, 1)


def test_period_change_uses_calendar_months(spark):
    df = spark.createDataFrame([("a", D(2024, 1, 1), 10), ("a", D(2024, 3, 1), 15), ("a", D(2024, 4, 1), 0),
                                ("a", D(2024, 5, 1), 5)], "k string, m date, v int")
    got = {r.m.month: (r.prev_v, r.v_change_pct) for r in rel.period_change(df, ["k"], "m", "v").collect()}
    assert got == {1: (None, None), 3: (None, None), 4: (15, -100.0), 5: (0, None)}


def test_rolling_calendar_against_rows(spark):
    df = spark.createDataFrame([("a", D(2024, 1, 1), 1), ("a", D(2024, 1, 2), 2), ("a", D(2024, 1, 9), 4)],
                               "k string, d date, n int")
    cal = {r.d.day: r.rolling_n for r in rel.rolling_sum(df, ["k"], "d", "n", 7).collect()}
    rows = {r.d.day: r.rolling_n for r in rel.rolling_sum(df, ["k"], "d", "n", 7, frame="rows").collect()}
    assert cal == {1: 1, 2: 3, 9: 4}
    assert rows == {1: 1, 2: 3, 9: 7}


def test_week_schemes(spark):
    df = spark.createDataFrame([(D(2025, 1, 1),), (D(2025, 1, 5),), (D(2024, 12, 30),)], "d date")
    got = df.select(rel.week(F.col("d"), "iso").alias("iso"), rel.week(F.col("d"), "sunday").alias("sun"),
                    rel.week(F.col("d"), "monday_date").alias("mon"),
                    rel.week(F.col("d"), "anchored", D(2024, 12, 30)).alias("anc")).collect()
    assert [(r.iso, r.sun, r.anc) for r in got] == [(1, 1, 1), (1, 2, 1), (1, 53, 1)]
    assert got[0].mon == D(2024, 12, 30)


def test_top_per_group_keeps_ties_and_string_agg_order(spark):
    df = spark.createDataFrame([("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "x", None), ("b", "y", 2)],
                               "g string, item string, n int")
    top = sorted((r.g, r.item) for r in rel.top_per_group(df, ["g"], "n").collect())
    assert top == [("a", "x"), ("a", "y"), ("b", "y")]
    s = {r.g: r.item for r in rel.string_agg(df, ["g"], "item", "n").collect()}
    # the NULL order key sorts first
    assert s == {"a": "z, x, y", "b": "x, y"}


def test_minutes_between_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 59), dt.datetime(2024, 1, 1, 10, 1, 1))],
                               "a timestamp, b timestamp")
    r = df.select(rel.minutes_between(F.col("a"), F.col("b")).alias("m"),
                  rel.minutes_between(F.col("a"), F.col("b"), False).alias("e")).collect()[0]
    assert r.m == 1.0 and abs(r.e - 2 / 60) < 1e-9


def test_band_is_half_open(spark):
    df = spark.createDataFrame([(0.0,), (1.99,), (2.0,), (2000.5,), (-1.0,)], "v double")
    lab, pos = rel.band(F.col("v"), [0, 2, 2000], ["low", "mid", "high"])
    assert [(r.l, r.p) for r in df.select(lab.alias("l"), pos.alias("p")).collect()] == \
        [("low", 1), ("low", 1), ("mid", 2), ("high", 3), (None, None)]


def test_date_dim(spark):
    rows = rel.date_dim(spark, D(2026, 2, 15), D(2026, 4, 1)).orderBy("month_start").collect()
    assert [(r.month_label, r.quarter, r.fiscal_year) for r in rows] == \
        [("Feb-26", "Q1", "FY25-26"), ("Mar-26", "Q1", "FY25-26"), ("Apr-26", "Q2", "FY26-27")]


def test_rounding_survives_very_large_sums(spark):
    from bizlens.functions.columns import half_up_div, ratio_round
    df = spark.createDataFrame([(10**17 + 5, 10)], "a long, b long")
    r = df.select(half_up_div(F.col("a"), F.col("b")).alias("q"), ratio_round("a", "a", 4, 100).alias("pct")).first()
    assert (r.q, r.pct) == (10**16 + 1, 100.0)


def test_partition_writes_ignore_the_session_setting(spark, tmp_path):
    from bizlens.sources import write_table
    path = str(tmp_path / "t")
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    both = spark.createDataFrame([(1, "jan"), (2, "feb")], "n int, month string")
    try:
        for mode in ("static", "dynamic"):
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
            write_table(both, path, ["month"])
            write_table(both.where("n = 2"), path, ["month"], keep_other_partitions=True)
            assert spark.read.parquet(path).count() == 2
            write_table(both.where("n = 2"), path, ["month"])
            assert spark.read.parquet(path).count() == 1
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)
