"""Campaigns, kitchen tickets, billing, snapshots, weekly sales, pay and listing
prices: against SQL over the given tables, and on rows made up for a rule."""

import datetime as dt
import os
import tempfile

import pytest

from bizlens.operators.intervals import at_time, disjoint_pieces
from bizlens.plans import attribution, fraud, listings, pay, subscriptions
from bizlens.sources import read_table
from tests.oracle import assert_same

QUERIES = [
    (attribution.click_visit_campaigns, attribution.CLICK_VISIT_CAMPAIGNS_SQL),
    (attribution.click_campaign_report_job, attribution.CLICK_CAMPAIGN_REPORT_JOB_SQL),
    (subscriptions.subs_billing_job, subscriptions.SUBS_BILLING_JOB_SQL),
    (fraud.payments_daily_snapshot, fraud.PAYMENTS_DAILY_SNAPSHOT_SQL),
    (pay.pay_report_job, pay.PAY_REPORT_JOB_SQL),
    (pay.pay_box_plot, pay.PAY_BOX_PLOT_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_equals_sql(spark, tables, query, sql):
    data = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_same(query(spark, data), data, sql)


def test_of_overlapping_ranges_the_later_started_wins(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    ranges = [("long", at("2025-01-01"), at("2025-03-01")), ("mid", at("2025-01-10T06:00"), at("2025-01-12T18:00")),
              ("late", at("2025-01-12T12:00"), at("2025-01-20")), ("moment", at("2025-01-15"), at("2025-01-15")),
              ("never", at("2025-01-09"), at("2025-01-08"))]
    times = [at(t) for t in ("2024-12-31T23:59:59", "2025-01-01", "2025-01-10T05:59", "2025-01-10T06:00", "2025-01-12T12:00",
                             "2025-01-12T11:59:59", "2025-01-15", "2025-01-15T00:00:01", "2025-01-20", "2025-01-20T00:00:01",
                             "2025-03-01", "2025-03-01T00:00:01")]
    pieces = disjoint_pieces(spark.createDataFrame([r for r in ranges if r[1] <= r[2]],
                                                   "name string, starts timestamp_ntz, ends timestamp_ntz"), "starts", "ends", ["name"])
    found = at_time(spark.createDataFrame([(t,) for t in times], "t timestamp_ntz"), "t", pieces).collect()
    expected = {t: max(((start, end, name) for name, start, end in ranges if start <= t <= end), default=(None,))[-1] for t in times}
    assert {r.t: r.name for r in found} == expected and len(found) == len(times)


def test_charges_keep_the_day_of_the_month(spark):
    day = dt.date.fromisoformat
    rows = [(1, 1, day("2021-01-31")), (1, 4, day("2021-04-30")), (2, 3, day("2020-02-29")), (3, 1, day("2021-01-05")),
            (3, 2, day("2021-01-05")), (3, 4, day("2021-02-05")), (4, 0, day("2022-02-28"))]
    got = subscriptions.charges(spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date")).collect()
    assert sorted((r.customer_id, str(r.charge_date), r.plan_id, r.amount) for r in got) == [
        (1, "2021-01-31", 1, 9.9), (1, "2021-02-28", 1, 9.9), (1, "2021-03-31", 1, 9.9),
        (2, "2020-02-29", 3, 199.0), (2, "2021-02-28", 3, 199.0), (2, "2022-02-28", 3, 199.0), (3, "2021-01-05", 2, 19.9)]


def test_a_snapshot_changes_only_the_days_of_a_batch(spark, sf_small):
    out = tempfile.mkdtemp(prefix="snapshot-")
    payments = read_table(spark, sf_small, "payments").where("timestamp < '2025-03-01'")
    late = payments.where("day(timestamp) = 7 AND hour(timestamp) < 12")
    first = {tuple(r) for r in fraud.refresh_daily_snapshot(spark, payments.join(late, "transaction_id", "left_anti")
                                                            .select(*payments.columns), out).collect()}
    both = {tuple(r) for r in fraud.refresh_daily_snapshot(spark, late, out).collect()}
    assert both == {tuple(r) for r in fraud.refresh_daily_snapshot(spark, late, out).collect()}
    assert {r[0].day for r in both ^ first} == {7} and sum(r[2] for r in both) == payments.select("transaction_id").distinct().count()
    assert both == {tuple(r) for r in fraud.daily_snapshot(payments.dropDuplicates(["transaction_id"])).collect()}


def test_cards_follow_nested_elements():
    # a page made up for the test, with elements left open and classes beside others
    page = """<div class="product-card big"><p class=product-name><b>Rice</b> &amp;<br> Beans&nbsp; 1 kg</p><div>
      <span class="product-price">&#8377;1,299.50</span><span class="product-price">9</span></div></div>
      <div class="product-card"><span class="product-name">No price</span></div><span class="product-price">5</span>
      <div class="product-card"><i class="product-name"> </i><i class="product-name">Later</i><i class="product-price">1</i></div>
      <div class="product-card"><i class="product-name">Open</i><i class="product-price">7"""
    assert listings.read_cards(page, "product-card", ["product-name", "product-price"]) == [
        ["Rice & Beans 1 kg", "₹1,299.50"], ["Open", "7"]]


def test_prices_between_platforms(spark):
    card = lambda name, price: (f'<div class="product-card"><div class="product-name">{name}</div>'
                                f'<span class="product-price">{price}</span></div>')
    pages = spark.createDataFrame([("a", card("Rice  1 KG", "₹ 1,000.50") + card("rice 1 kg", "999.50") + card("Rice 1 kg", "Sold out")),
                                   ("b", card(" RICE 1 kg", "1,250") + card("Free", "0")), ("b", None), ("c", "")],
                                  "platform string, html string")
    got = sorted(tuple(r) for r in listings.compare_prices(listings.product_cards(pages)).collect())
    assert got == [("free", "b", 1, 0.0, 0.0, 0.0, None), ("rice 1 kg", "a", 2, 999.5, 1000.0, 1000.5, 0.0),
                   ("rice 1 kg", "b", 1, 1250.0, 1250.0, 1250.0, 25.0)]
