"""Influencer campaign performance: unit economics, ranking with a
recommendation, segment efficiency and portfolio return.

Input ``campaigns``: influencer_id, influencer_name, platform, tier,
reach, impressions, engagement_rate, clicks, conversions, spend_usd,
revenue_usd.  Zero divisors give NULL, never infinity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions import count_when, rnd

# recommendation by lower bound of the rounded ROI %, first match wins
RECOMMENDATIONS = [("SCALE", 80), ("MONITOR", 10), ("OPTIMIZE", -20)]


def _div(a, b):
    return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))


def campaign_metrics(campaigns: DataFrame) -> DataFrame:
    """CTR on reach, conversion per click, CPA, return on spend, ROI %
    (1 dp), CPM and revenue per 1,000 reach (others 2 dp)."""
    return campaigns.select(
        "*",
        rnd(_div("clicks", "reach") * 100, 2).alias("ctr_pct"),
        rnd(_div("conversions", "clicks") * 100, 2).alias("conversion_pct"),
        rnd(_div("spend_usd", "conversions"), 2).alias("cpa"),
        rnd(_div("revenue_usd", "spend_usd"), 2).alias("return_on_spend"),
        rnd(F.try_divide((F.col("revenue_usd") - F.col("spend_usd")) * 100.0, F.col("spend_usd")), 1).alias("roi_pct"),
        rnd(_div("spend_usd", "impressions") * 1000, 2).alias("cpm"),
        rnd(_div("revenue_usd", "reach") * 1000, 2).alias("revenue_per_1k_reach"))


def recommendation(roi: F.Column) -> F.Column:
    expr = F.lit("DROP")
    for label, lo in reversed(RECOMMENDATIONS):
        expr = F.when(roi >= lo, F.lit(label)).otherwise(expr)
    return F.when(roi.isNotNull(), expr)


def rank_and_recommend(metrics: DataFrame) -> DataFrame:
    """Rank campaigns on rounded ROI (ties share the lowest rank) and
    recommend SCALE, MONITOR, OPTIMIZE or DROP.

    The rank is computed on the distinct rounded ROI values and their
    cumulative counts, then joined back, so no window ever holds every
    campaign."""
    vals = metrics.groupBy("roi_pct").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("roi_pct").isNotNull())
    w = Window.orderBy(F.col("roi_pct").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = vals.select("roi_pct", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("roi_rank"))
    return (metrics.join(ranks, "roi_pct", "left")
            .withColumn("recommendation", recommendation(F.col("roi_pct"))))


def segment_efficiency(metrics: DataFrame, by: str = "platform") -> DataFrame:
    """Mean ROI, CPA, return and engagement per group, with the ROI spread
    (quartiles and interquartile range)."""
    g = metrics.groupBy(F.col(by).alias("grp")).agg(
        F.count(F.lit(1)).alias("campaigns"), rnd(F.avg("roi_pct"), 2).alias("avg_roi_pct"),
        rnd(F.avg("cpa"), 2).alias("avg_cpa"), rnd(F.avg("return_on_spend"), 2).alias("avg_return"),
        rnd(F.avg("engagement_rate"), 2).alias("avg_engagement"),
        F.percentile_approx("roi_pct", [0.25, 0.75], 10000).alias("q"))
    return g.select(F.lit(by).alias("dimension"), "grp", "campaigns", "avg_roi_pct", "avg_cpa", "avg_return",
                    "avg_engagement", F.col("q")[0].alias("roi_q1"), F.col("q")[1].alias("roi_q3"),
                    rnd(F.col("q")[1] - F.col("q")[0], 2).alias("roi_iqr"))


def portfolio_roi(ranked: DataFrame, k: int = 10) -> DataFrame:
    """Total spend and revenue, pooled ROI, counts per recommendation, and
    the mean ROI of the top and bottom ``k`` campaigns."""
    tot = ranked.agg(
        rnd(F.sum("spend_usd"), 2).alias("total_spend"), rnd(F.sum("revenue_usd"), 2).alias("total_revenue"),
        rnd(F.try_divide((F.sum("revenue_usd") - F.sum("spend_usd")) * 100.0, F.sum("spend_usd")), 1)
        .alias("pooled_roi_pct"),
        *[count_when(F.col("recommendation") == lab).alias(f"n_{lab.lower()}") for lab, _ in RECOMMENDATIONS],
        count_when(F.col("recommendation") == "DROP").alias("n_drop"))
    top = ranked.filter(F.col("roi_pct").isNotNull()).orderBy(F.col("roi_pct").desc(), "influencer_id").limit(k) \
        .agg(rnd(F.avg("roi_pct"), 2).alias("top_avg_roi_pct"))
    bottom = ranked.filter(F.col("roi_pct").isNotNull()).orderBy(F.col("roi_pct").asc(), "influencer_id").limit(k) \
        .agg(rnd(F.avg("roi_pct"), 2).alias("bottom_avg_roi_pct"))
    return tot.crossJoin(top).crossJoin(bottom)
