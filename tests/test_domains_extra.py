"""Fixtures for the operators whose inputs are supplied by the caller:
loyalty, campaigns, delivery cleaning, weekly sales, moderation weeks,
review labels, listings, hierarchies and pay."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizlens.plans import (campaigns, delivery, listings, loyalty, moderation, pay, reviews,
                           )

D = dt.date


@pytest.fixture(scope="module")
def restaurant(spark):
    # the small restaurant example: three customers, three dishes, two members
    sales = [("A", D(2021, 1, 1), 1), ("A", D(2021, 1, 1), 2), ("A", D(2021, 1, 7), 2), ("A", D(2021, 1, 10), 3),
             ("A", D(2021, 1, 11), 3), ("A", D(2021, 1, 11), 3), ("B", D(2021, 1, 1), 2), ("B", D(2021, 1, 2), 2),
             ("B", D(2021, 1, 4), 1), ("B", D(2021, 1, 11), 1), ("B", D(2021, 1, 16), 3), ("B", D(2021, 2, 1), 3),
             ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 7), 3)]
    s = spark.createDataFrame(sales, "customer_id string, order_date date, product_id int")
    m = spark.createDataFrame([(1, "sushi", 10.0), (2, "curry", 15.0), (3, "ramen", 12.0)],
                              "product_id int, product_name string, price double")
    mem = spark.createDataFrame([("A", D(2021, 1, 7)), ("B", D(2021, 1, 9))], "customer_id string, join_date date")
    return s, m, mem


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_restaurant_spend_and_visits(restaurant):
    s, m, _ = restaurant
    got = loyalty.customer_spend(s, m).collect()
    assert {r.customer_id: (r.total_spend, r.visit_days) for r in got} == \
        {"A": (76.0, 4), "B": (74.0, 6), "C": (36.0, 2)}


def test_restaurant_points(restaurant):
    s, m, mem = restaurant
    assert as_dict(loyalty.points(s, m, mem, promo_product=1, promo_days=0), "customer_id", "points") == \
        {"A": 860.0, "B": 940.0, "C": 360.0}
    promo = loyalty.points(s, m, mem, promo_product=1, include_pre_join=False, until=D(2021, 1, 31))
    assert as_dict(promo, "customer_id", "points") == {"A": 1020.0, "B": 320.0}


def test_restaurant_first_items_and_ranking(restaurant):
    s, m, mem = restaurant
    first = {(r.customer_id, r.product_name) for r in loyalty.first_items(s, m).collect()}
    assert first == {("A", "sushi"), ("A", "curry"), ("B", "curry"), ("C", "ramen")}
    r = loyalty.member_ranking(s, m, mem).filter("customer_id = 'A'").orderBy("order_date", "product_name").collect()
    assert [x.ranking for x in r] == [None, None, 1, 2, 3, 3]
    aj = {x.customer_id: x for x in loyalty.around_join(s, m, mem).collect()}
    assert aj["A"].first_items_after == "ramen" and aj["A"].last_items_before == "curry, sushi"
    assert (aj["B"].items_before, aj["B"].spend_before) == (3, 40.0)


def test_campaign_unit_economics(spark):
    # one campaign with published figures
    df = spark.createDataFrame([(1, "x", "Instagram", "Macro", 1363662, 3452181, 4.1, 58988, 857, 10355.75, 86466.45)],
                               "influencer_id int, influencer_name string, platform string, tier string, reach long, "
                               "impressions long, engagement_rate double, clicks long, conversions long, "
                               "spend_usd double, revenue_usd double")
    r = campaigns.rank_and_recommend(campaigns.campaign_metrics(df)).collect()[0]
    assert (r.ctr_pct, r.conversion_pct, r.cpa, r.return_on_spend, r.roi_pct, r.cpm, r.revenue_per_1k_reach) == \
        (4.33, 1.45, 12.08, 8.35, 735.0, 3.0, 63.41)
    assert (r.recommendation, r.roi_rank) == ("SCALE", 1)


def test_campaign_rank_ties_and_zero_spend(spark):
    rows = [(i, f"c{i}", "p", "t", 100, 1000, 1.0, 10, 1, s, r) for i, (s, r) in
            enumerate([(100.0, 150.0), (100.0, 150.0), (100.0, 90.0), (0.0, 5.0)])]
    df = spark.createDataFrame(rows, "influencer_id int, influencer_name string, platform string, tier string, "
                                     "reach long, impressions long, engagement_rate double, clicks long, "
                                     "conversions long, spend_usd double, revenue_usd double")
    got = {r.influencer_id: (r.roi_pct, r.roi_rank, r.recommendation)
           for r in campaigns.rank_and_recommend(campaigns.campaign_metrics(df)).collect()}
    assert got == {0: (50.0, 1, "MONITOR"), 1: (50.0, 1, "MONITOR"), 2: (-10.0, 3, "OPTIMIZE"), 3: (None, None, None)}


def test_delivery_text_cleanup(spark):
    # raw runner records with the varied spellings the source uses
    rows = [(1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
            (2, 1, "null", "null", "null", "Restaurant Cancellation"),
            (3, 2, "2020-01-03 00:12:37", "13.4 km", "20 mins", None),
            (4, 2, "", "", "", "null")]
    df = spark.createDataFrame(rows, "order_id int, runner_id int, pickup_time string, distance string, "
                                     "duration string, cancellation string")
    got = {r.order_id: r for r in delivery.clean_runner_orders(df).collect()}
    assert (got[1].distance_km, got[1].duration_min, got[1].cancellation) == (20.0, 32.0, None)
    assert got[2].pickup_time is None and got[2].distance_km is None and got[2].cancellation == "Restaurant Cancellation"
    assert (got[3].distance_km, got[3].duration_min) == (13.4, 20.0)
    assert got[4].cancellation is None
    sr = {r.runner_id: r.success_pct for r in delivery.success_rate(df).collect()}
    assert sr == {1: 50.0, 2: 50.0}


def test_sunday_start_week(spark):
    days = [D(2025, 1, 1), D(2025, 1, 4), D(2025, 1, 5), D(2025, 12, 31), D(2023, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(moderation.sunday_week(F.col("d")).alias("w")).collect()]
    # 2025-01-01 is a Wednesday: the first Sunday (5 Jan) starts week 2
    assert got == [1, 1, 2, 53, 1]


def test_attach_labels_parsing(spark):
    r = spark.createDataFrame([(1, "Protein Bar"), (2, "Rose Water"), (3, "Bamboo Brush")],
                              "review_id long, product string")
    # made-up classifier responses, with a bad line and a repeated id
    resp = spark.createDataFrame([(1, "1|positive|effectiveness\nnot a line\n2|NEGATIVE|delivery"),
                                  (2, "2|neutral|pricing\n9|angry|other")], "response_no long, text string")
    got = {x.review_id: (x.sentiment, x.theme) for x in reviews.attach_labels(r, resp).collect()}
    assert got == {1: ("positive", "effectiveness"), 2: ("neutral", "pricing"), 3: ("neutral", "other")}
    tags = {x.review_id: x.theme for x in reviews.tag_themes(
        r, [("bar", "pricing"), ("water", "delivery"), ("rose", "packaging")]).collect()}
    assert tags == {1: "pricing", 2: "delivery", 3: "other"}


def test_listing_cards_skip_incomplete(spark):
    # made-up listing page
    html = ('<div class="card"><h3>Milk 1L</h3><span>Rs 62</span></div>'
            '<div class="card"><h3></h3><span>Rs 10</span></div><div class="card"><h3>Bread</h3><span>Rs 45.50</span></div>')
    pages = spark.createDataFrame([(1, "https://shop.example.com/c/1", html)], "page_id long, url string, html string")
    pat = r'<div class="card"><h3>([^<]*)</h3><span>([^<]*)</span></div>'
    got = listings.extract_cards(pages, pat, ["name", "price"]).withColumn("p", listings.parse_price(F.col("price")))
    assert [(r.name, r.p, r.platform) for r in got.orderBy("position").collect()] == \
        [("Milk 1L", 62.0, "shop.example.com"), ("Bread", 45.5, "shop.example.com")]


def test_pay_gap_against_direct_computation(spark):
    rows = [(1, "Male", "A", 10.0), (2, "Male", "A", 14.0), (3, "Female", "A", 9.0), (4, "Female", "B", 8.0),
            (5, "Male", "B", 10.0)]
    df = spark.createDataFrame(rows, "employee_id int, gender string, job_role string, total_ctc_lpa double")
    got = {r.group: r.gap_pct for r in pay.pay_gap(df).collect()}
    assert got == {"A": round(100 * (12 - 9) / 12, 2), "B": 20.0, "ALL": round(100 * (34 / 3 - 8.5) / (34 / 3), 2)}
