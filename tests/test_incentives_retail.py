"""Incentive and retail analyses against their DuckDB statements and the
published scoring example."""

import datetime as dt
import itertools
import os
import random

import pytest
from bizlens.plans import receipts


def test_monthly_receipts_by_hand(spark, tmp_path):
    day = dt.datetime
    orders = [(1, 2, day(2025, 1, 31, 23)), (2, 3, day(2025, 1, 1)), (3, 4, day(2025, 2, 1)), (4, 5, None)]
    lines = [(1, 10, 1.0, 100.0, 0.1), (1, 10, 1.0, 100.0, 0.1), (1, 11, 2.0, 50.0, None), (1, 12, 1.0, None, 0.5),
             (2, 10, 1.0, 10.0, 0.0), (2, 11, 1.0, 10.0, 0.0), (2, 12, 1.0, 10.0, 0.0), (2, 13, 1.0, 10.0, 0.0),
             (3, 10, 1.0, 7.0, 0.0), (3, None, 1.0, 3.0, 0.0), (4, 10, 1.0, 5.0, 0.0), (5, 10, 1.0, 6.0, 0.0)]
    parts = [(k, f"brand {k % 2}", "type") for k in range(10, 14)]
    for name, rows, schema in [
            ("orders", orders, "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz"),
            ("part", parts, "p_partkey long, p_brand string, p_type string"),
            ("lineitem", lines, "l_orderkey long, l_partkey long, l_quantity double, l_extendedprice double, l_discount double")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    january = dt.date(2025, 1, 1)
    report = {r.month_start: r for r in receipts.retail_report_job(spark, str(tmp_path), f"{tmp_path}/all").collect()}
    assert {m: r.baskets for m, r in report.items()} == {january: 2, dt.date(2025, 2, 1): 1, None: 2}
    assert tuple(report[january])[1:] == pytest.approx((2, 3.5, 92.5, 145.0, 197.5, 10.0, 50.0, 250.0, 40.0))
    assert report[None].member_revenue is None and report[None].guest_revenue == 5.5

    table = lambda run, name: spark.read.parquet(f"{tmp_path}/{run}/{name}").where("month_start = '2025-01-01'").collect()
    assert [tuple(r) for r in table("all", "top_triples")] == [(january, 10, 11, 12, 2)]
    assert {r.l_partkey: (r.revenue, r.basket_pct) for r in table("all", "products")} == {
        10: (210.0, 100.0), 11: (60.0, 100.0), 12: (10.0, 100.0), 13: (10.0, 50.0)}
    assert [r.l_partkey for r in sorted(table("all", "top_products"), key=lambda r: r.place)][:2] == [10, 11]
    assert {r.label: r.share_pct for r in table("all", "shares") if r.level == "segment"} == pytest.approx(
        {"brand 0": 100 * 220 / 290, "brand 1": 100 * 70 / 290})

    one = receipts.retail_report_job(spark, str(tmp_path), f"{tmp_path}/one", month=january).collect()
    assert one == [report[january]]
    cells = {(r.report, r.label, r.measure): r.value for r in receipts.retail_monthly_report(spark, str(tmp_path), january).collect()}
    assert cells["product", "10", "revenue"] == 210 and cells["basket", "all", "revenue_p50"] == 145
    assert cells["split", "all", "member_pct"] == 50 and len(cells) == 4 * 4 + 6 + 3 + 3 * 2
