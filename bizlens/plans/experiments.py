"""A/B experiment analysis over the exposure log.

Everything is derived from one scan that reduces the exposures to
sufficient statistics per experiment and arm (counts, conversions, clicks,
revenue mean and variance).  The significance tests, the verdict and the
portfolio views then work on one row per experiment, so the cost of the
job is one shuffle of partial aggregates whatever the number of exposures.

The adjusted effect reduces exposures further, to (experiment, arm,
channel) cells, and fits one small unpenalised logistic model per
experiment with NumPy inside ``applyInPandas``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import count_when, mean_money, norm_lower, pct, rnd, sum_money
from bizlens.functions import sqltext as sq
from bizlens.functions.stats import (chi2_2x2, chi2_p_1df, t_p_two_sided, welch_t)
from bizlens.operators.basics import in_parts
from bizlens.session import run_folder
from bizlens.sources import SCHEMAS, read_table, table_path, write_table

ALPHA = 0.05
VERDICTS = ["Significant lift", "Significant negative effect",
            "Significant revenue lift only", "No significant difference",
            "Inconclusive (underpowered)"]

REPORT_COLUMNS = [
    "experiment_id", "experiment_name", "n_control", "n_treatment",
    "ctrl_conv_rate_pct", "treat_conv_rate_pct", "conv_lift_pp",
    "conv_relative_lift_pct", "ctr_lift_pp", "ctrl_avg_revenue",
    "treat_avg_revenue", "chi2_stat_conv", "p_conv", "chi2_stat_ctr", "p_ctr",
    "t_stat_revenue", "p_revenue", "min_p_value", "confidence_pct",
    "significant", "verdict"]


def exposures_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures with exact repeated rows collapsed.  They stay dealt by user
    within each group that the rollup counts, so that it needs no second shuffle."""
    e = read_table(spark, data_dir, "exposures")
    return in_parts(e, e.count(), "experiment_id", "exposure_month", "variant", "channel", "user_id").distinct()


def _nan_to_null(c):
    return F.when(~F.isnan(c), c)


def arm_statistics(exposures: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` one row with both arms' sufficient statistics.

    Variants are compared trimmed and lower-cased; rows of other variants
    are ignored.  Revenue statistics skip NULL revenue."""
    e = (exposures.withColumn("arm", norm_lower("variant"))
         .filter(F.col("arm").isin("control", "treatment")))
    per_arm = e.groupBy(*keys, "arm").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("converted").cast("long").alias("conv"),
        F.sum("clicked").cast("long").alias("clk"),
        F.count("revenue").alias("rev_n"),
        F.avg("revenue").alias("rev_mean"),
        F.var_samp("revenue").alias("rev_var"),
        mean_money("revenue", 4).alias("rev_avg4"))
    stats = ["n", "conv", "clk", "rev_n", "rev_mean", "rev_var", "rev_avg4"]
    aggs = []
    for arm, p in (("control", "c_"), ("treatment", "t_")):
        aggs += [F.max(F.when(F.col("arm") == arm, F.col(s))).alias(p + s) for s in stats]
    out = per_arm.groupBy(*keys).agg(*aggs)
    # the name is the smallest over all of the experiment's rows, whatever
    # their variant spelling
    names = exposures.groupBy(*keys).agg(F.min("experiment_name").alias("experiment_name"))
    out = out.join(names, keys, "left")
    return out.fillna(0, subset=["c_n", "t_n", "c_conv", "t_conv", "c_clk", "t_clk",
                                 "c_rev_n", "t_rev_n"])


def significance_report(arms: DataFrame, keys: list[str], alpha: float = ALPHA) -> DataFrame:
    """Rates, lifts, chi-square tests on conversion and clicks, Welch's t on
    revenue, the smallest p-value and the verdict, per ``keys``.

    Statistics are rounded to 4 places and p-values to 6 before any
    comparison, so the verdict is reproducible from the published numbers.
    """
    c, t = F.col, F.col
    ctrl_rate = F.try_divide(c("c_conv").cast("double"), c("c_n"))
    treat_rate = F.try_divide(c("t_conv").cast("double"), c("t_n"))
    lift = (treat_rate - ctrl_rate) * 100
    ctr_lift = (F.try_divide(c("t_clk").cast("double"), c("t_n"))
                - F.try_divide(c("c_clk").cast("double"), c("c_n"))) * 100

    def chi(pos_c, pos_t):
        a, b = c(pos_c), c("c_n") - c(pos_c)
        cc, d = c(pos_t), c("t_n") - c(pos_t)
        ok = (a >= 5) & (b >= 5) & (cc >= 5) & (d >= 5)
        stat = F.when(ok, chi2_2x2(a, b, cc, d))
        return rnd(stat, 4), rnd(_nan_to_null(chi2_p_1df(stat)), 6)

    chi_conv, p_conv = chi("c_conv", "t_conv")
    chi_ctr, p_ctr = chi("c_clk", "t_clk")
    tstat, tdf = welch_t(c("t_rev_mean"), c("t_rev_var"), c("t_rev_n"),
                         c("c_rev_mean"), c("c_rev_var"), c("c_rev_n"))
    t_ok = (c("t_rev_n") >= 30) & (c("c_rev_n") >= 30)
    tstat = F.when(t_ok, tstat)
    p_rev = rnd(_nan_to_null(t_p_two_sided(tstat, tdf)), 6)

    r = arms.select(
        *keys, "experiment_name",
        c("c_n").alias("n_control"), c("t_n").alias("n_treatment"),
        rnd(ctrl_rate * 100, 4).alias("ctrl_conv_rate_pct"),
        rnd(treat_rate * 100, 4).alias("treat_conv_rate_pct"),
        rnd(lift, 4).alias("conv_lift_pp"),
        rnd(F.try_divide(lift, ctrl_rate * 100) * 100, 2).alias("conv_relative_lift_pct"),
        rnd(ctr_lift, 4).alias("ctr_lift_pp"),
        c("c_rev_avg4").alias("ctrl_avg_revenue"),
        c("t_rev_avg4").alias("treat_avg_revenue"),
        chi_conv.alias("chi2_stat_conv"), p_conv.alias("p_conv"),
        chi_ctr.alias("chi2_stat_ctr"), p_ctr.alias("p_ctr"),
        rnd(tstat, 4).alias("t_stat_revenue"), p_rev.alias("p_revenue"))
    min_p = F.coalesce(F.least("p_conv", "p_ctr", "p_revenue"), F.lit(1.0))
    sig = (F.coalesce(c("p_conv") < alpha, F.lit(False))
           | F.coalesce(c("p_revenue") < alpha, F.lit(False)))
    lift4 = c("conv_lift_pp")
    verdict = (F.when(sig & (lift4 > 0), VERDICTS[0])
               .when(sig & (lift4 < 0), VERDICTS[1])
               .when(sig, VERDICTS[2])
               .when(F.abs(lift4) < 0.05, VERDICTS[3])
               .otherwise(VERDICTS[4]))
    return (r.withColumn("min_p_value", min_p)
            .withColumn("confidence_pct", rnd((1 - c("min_p_value")) * 100, 2))
            .withColumn("significant", c("min_p_value") < alpha)
            .withColumn("verdict", verdict))


def experiment_report(exposures: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """One significance report row per experiment."""
    keys = ["experiment_id"]
    return significance_report(arm_statistics(exposures, keys), keys, alpha).select(*REPORT_COLUMNS)


# --------------------------------------------------------------------------
def exposure_rollup(exposures: DataFrame) -> DataFrame:
    """Per experiment, month, variant and channel (values as stored): rows,
    distinct users, clicks, conversions, revenue, CTR, conversion rate and
    mean revenue."""
    g = exposures.groupBy("experiment_id", "exposure_month", "variant", "channel").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.count_distinct("user_id").alias("users"),
        F.sum("clicked").cast("long").alias("clicks"),
        F.sum("converted").cast("long").alias("conversions"),
        sum_money("revenue").alias("revenue"),
        mean_money("revenue", 4).alias("avg_revenue"))
    return g.select(
        "experiment_id", "exposure_month", "variant", "channel", "exposures", "users",
        "clicks", "conversions", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        rnd(F.col("clicks") / F.col("exposures"), 5).alias("ctr"),
        rnd(F.col("conversions") / F.col("exposures"), 5).alias("conversion_rate"),
        "avg_revenue")


def experiment_exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure rollup over the deduplicated exposure log."""
    return exposure_rollup(exposures_once(spark, data_dir))


EXPERIMENT_EXPOSURE_ROLLUP_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM exposures)
SELECT experiment_id, exposure_month, variant, channel, count(*) AS exposures,
       count(DISTINCT user_id) AS users, sum(clicked)::BIGINT AS clicks,
       sum(converted)::BIGINT AS conversions,
       coalesce({sq.sum_money("revenue")}, 0) AS revenue,
       round(sum(clicked) / count(*), 5) AS ctr,
       round(sum(converted) / count(*), 5) AS conversion_rate,
       {sq.mean_money("revenue", 4)} AS avg_revenue
FROM e GROUP BY experiment_id, exposure_month, variant, channel
"""


# --------------------------------------------------------------------------
def experiment_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users exposed to both arms of one experiment, which invalidate the
    comparison, per experiment."""
    e = read_table(spark, data_dir, "exposures").withColumn("arm", norm_lower("variant"))
    per_user = e.groupBy("experiment_id", "user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max((F.col("arm") == "control").cast("int")).alias("in_c"),
        F.max((F.col("arm") == "treatment").cast("int")).alias("in_t"))
    mixed = (F.col("in_c") == 1) & (F.col("in_t") == 1)
    return (per_user.groupBy("experiment_id").agg(
        F.count("user_id").alias("users"),
        count_when(mixed).alias("mixed_users"),
        F.coalesce(F.sum(F.when(mixed, F.col("rows"))), F.lit(0)).cast("long").alias("mixed_rows"))
        .withColumn("mixed_pct", pct("mixed_users", "users", 3)))


EXPERIMENT_CONTAMINATION_SQL = f"""
WITH u AS (SELECT experiment_id, user_id, count(*) AS rows,
                  bool_or(lower(trim(variant)) = 'control') AND bool_or(lower(trim(variant)) = 'treatment') AS mixed
           FROM exposures GROUP BY experiment_id, user_id)
SELECT experiment_id, count(user_id) AS users, count(*) FILTER (WHERE mixed) AS mixed_users,
       coalesce(sum(rows) FILTER (WHERE mixed), 0)::BIGINT AS mixed_rows,
       {sq.pct("count(*) FILTER (WHERE mixed)", "count(user_id)", 3)} AS mixed_pct
FROM u GROUP BY experiment_id
"""


# --------------------------------------------------------------------------
def experiment_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                            exact_below: int = 1500) -> DataFrame:
    """Approximate distinct users per experiment and arm for dashboards over
    very large logs.

    Each group keeps a HyperLogLog++ sketch (relative standard deviation
    ``rsd``), so the work is one pass of fixed-size partial aggregates.
    Groups whose estimate is under ``exact_below`` are small by
    construction; their users are counted exactly so small groups are
    never off."""
    e = read_table(spark, data_dir, "exposures").select("experiment_id", "variant", "user_id")
    est = e.groupBy("experiment_id", "variant").agg(
        F.approx_count_distinct("user_id", rsd).alias("est"),
        F.count(F.lit(1)).alias("exposures"))
    small = est.filter(F.col("est") < exact_below).select("experiment_id", "variant")
    exact = (e.join(small, ["experiment_id", "variant"], "left_semi")
             .groupBy("experiment_id", "variant")
             .agg(F.count_distinct("user_id").alias("exact")))
    return (est.join(exact, ["experiment_id", "variant"], "left")
            .select("experiment_id", "variant",
                    F.coalesce("exact", "est").cast("long").alias("approx_users"),
                    "exposures"))


# --------------------------------------------------------------------------
def experiment_report_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows computed directly from the exposure table."""
    return experiment_report(exposures_once(spark, data_dir))


def experiment_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """End-to-end A/B readout.

    Reads exposures with the declared schema, stores them as Parquet
    partitioned by experiment and month, stores the experiment x month x
    variant x channel rollup, and publishes the report with a fixed column
    order.  Every output is written in overwrite mode, so a rerun after a
    stop replaces rather than appends.  Returns the published report."""
    out = out_dir or run_folder(spark, "experiment-report")
    raw = spark.read.schema(SCHEMAS["exposures"]).parquet(table_path(data_dir, "exposures"))
    write_table(raw, f"{out}/exposures", ["experiment_id", "exposure_month"])
    stored = spark.read.parquet(f"{out}/exposures").select(
        *[f.name for f in SCHEMAS["exposures"].fields]).distinct()
    write_table(exposure_rollup(stored), f"{out}/exposure_rollup")
    write_table(experiment_report(stored).coalesce(1), f"{out}/report")
    return spark.read.parquet(f"{out}/report").select(*REPORT_COLUMNS)


# --------------------------------------------------------------------------
def experiment_monthly_readout(spark: SparkSession, data_dir: str, min_rows: int = 500) -> DataFrame:
    """Re-run the significance test per experiment and month, skipping
    groups under ``min_rows`` rows, and count wins, losses and no-effects."""
    keys = ["experiment_id", "exposure_month"]
    arms = arm_statistics(exposures_once(spark, data_dir), keys)
    arms = arms.filter(F.col("c_n") + F.col("t_n") >= min_rows)
    rep = significance_report(arms, keys)
    return (rep.groupBy("exposure_month").agg(
        F.count(F.lit(1)).alias("tested"),
        count_when(F.col("verdict") == VERDICTS[0]).alias("wins"),
        count_when(F.col("verdict") == VERDICTS[1]).alias("losses"),
        count_when(F.col("verdict") == VERDICTS[3]).alias("no_effect"))
        .withColumn("win_rate_pct", pct("wins", "tested", 1)))


# --------------------------------------------------------------------------
def portfolio_summary(report: DataFrame) -> DataFrame:
    """Across experiments: lift rank, -log10 p-values, and wins, stops, win
    rate and mean winning lift repeated on every row."""
    win = F.col("verdict") == VERDICTS[0]
    stop = F.col("verdict").isin(VERDICTS[1], VERDICTS[3])
    totals = report.agg(
        count_when(win).alias("total_wins"), count_when(stop).alias("total_stops"),
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.when(win, F.col("conv_lift_pp"))).alias("_mwl"))
    neglog = lambda p: F.when(p.isNotNull(), -F.log10(F.greatest(p, F.lit(1e-300))))
    w = Window.orderBy(F.col("conv_lift_pp").desc_nulls_last())
    ranked = report.select(
        "experiment_id", "conv_lift_pp", F.rank().over(w).alias("lift_rank"),
        neglog(F.col("p_conv")).alias("neglog_p_conv"),
        neglog(F.col("p_revenue")).alias("neglog_p_revenue"))
    return ranked.crossJoin(F.broadcast(totals)).select(
        "experiment_id", "conv_lift_pp", "lift_rank", "neglog_p_conv", "neglog_p_revenue",
        "total_wins", "total_stops",
        pct("total_wins", "_n", 1).alias("portfolio_win_rate_pct"),
        rnd("_mwl", 4).alias("mean_winning_lift_pp"))


def experiment_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio view of the per-experiment report (one row per experiment,
    so the unpartitioned rank runs over a table of experiments, not rows)."""
    return portfolio_summary(experiment_report_of(spark, data_dir))


# --------------------------------------------------------------------------
MAX_NEWTON_STEPS = 200
ADJUSTED_SCHEMA = "experiment_id string, coef_treatment double, odds_ratio double, wald_p double"


def has_finite_fit(arm: np.ndarray, channel: np.ndarray, n: np.ndarray, y: np.ndarray) -> bool:
    """Whether an additive logistic model of arm and channel has a finite and
    unique optimum over cells of ``n`` rows with ``y`` conversions.

    A cell without conversions pushes its arm's effect below its channel's, a
    cell with nothing else pushes it above, and a mixed cell holds the two
    together.  The optimum is finite if every push is held in a circle, and
    the arms can be compared if pushes connect them."""
    nodes = 2 + int(channel.max()) + 1
    reach = np.eye(nodes, dtype=bool)
    reach[arm[y < n], 2 + channel[y < n]] = True
    reach[2 + channel[y > 0], arm[y > 0]] = True
    for _ in range(nodes.bit_length()):
        reach = reach @ reach
    return bool((reach == reach.T).all() and reach[0, 1])


def fit_logistic_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """Unpenalised logistic fit of conversion on treatment plus one-hot
    channel (alphabetically first channel as base) for one experiment,
    from binomial cells (treatment, channel, n, conversions).

    Returns NULLs when either outcome has under 10 rows or the likelihood
    has no finite optimum (see ``has_finite_fit``)."""
    exp_id = cells["experiment_id"].iloc[0]
    answer = lambda *values: pd.DataFrame([[exp_id, *values]],
                                          columns=["experiment_id", "coef_treatment", "odds_ratio", "wald_p"])
    n = cells["n"].to_numpy(dtype=float)
    y = cells["conv"].to_numpy(dtype=float)
    arm = cells["treat"].to_numpy(dtype=int)
    names = sorted(cells["channel"].dropna().unique().tolist())
    channel = np.array([names.index(c) if c in names else 0 for c in cells["channel"]])
    if y.sum() < 10 or (n - y).sum() < 10 or not has_finite_fit(arm, channel, n, y):
        return answer(None, None, None)
    x = np.column_stack([np.ones(len(cells)), arm, *(channel == k for k in range(1, len(names)))]).astype(float)
    likelihood = lambda b: float(y @ (x @ b) - n @ np.logaddexp(0, x @ b))
    information = lambda b: x.T @ (x * (n / (2 + np.exp(x @ b) + np.exp(-x @ b)))[:, None])
    beta = np.zeros(x.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        step = np.linalg.solve(information(beta), x.T @ (y - n / (1 + np.exp(-x @ beta))))
        now = likelihood(beta)
        while likelihood(beta + step) < now - 1e-9 * abs(now):  # a full step may overshoot
            step /= 2
        beta = beta + step
        if np.abs(step).max() < 1e-10 * (1 + np.abs(beta).max()):
            break
    effect, error = float(beta[1]), math.sqrt(np.linalg.inv(information(beta))[1, 1])
    return answer(effect, math.exp(effect), math.erfc(abs(effect / error) / math.sqrt(2)))


def experiment_adjusted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the treatment effect on conversion adjusted for
    channel by an unpenalised logistic fit, with odds ratio and Wald p.

    Exposures are first reduced to (experiment, arm, channel) cells by a
    distributed aggregate; each experiment's fit then sees only its handful
    of cells."""
    e = (exposures_once(spark, data_dir).withColumn("arm", norm_lower("variant"))
         .filter(F.col("arm").isin("control", "treatment")))
    cells = e.groupBy("experiment_id", (F.col("arm") == "treatment").cast("int").alias("treat"),
                      "channel").agg(F.count(F.lit(1)).alias("n"),
                                     F.sum("converted").cast("long").alias("conv"))
    return cells.groupBy("experiment_id").applyInPandas(fit_logistic_cells, ADJUSTED_SCHEMA)


# --------------------------------------------------------------------------
def sample_ratio_check(exposures: DataFrame, alpha: float = 0.001) -> DataFrame:
    """Per experiment, a chi-square goodness-of-fit test of the control and
    treatment row counts against an even split.  A p-value under ``alpha``
    means the assignment itself is broken, so the lift should not be read."""
    arms = arm_statistics(exposures, ["experiment_id"])
    n = (F.col("c_n") + F.col("t_n")).cast("double")
    half = n / 2
    stat = F.try_divide(F.pow(F.col("c_n") - half, 2) + F.pow(F.col("t_n") - half, 2), half)
    p = F.when(stat.isNotNull(), rnd(_nan_to_null(chi2_p_1df(stat)), 6))
    return arms.select(
        "experiment_id", F.col("c_n").alias("n_control"), F.col("t_n").alias("n_treatment"),
        rnd(F.try_divide(F.col("t_n") * 100.0, n), 4).alias("treatment_share_pct"),
        rnd(stat, 4).alias("chi2_stat"), p.alias("p_value"), (p < alpha).alias("mismatch"))


def experiment_sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ratio check over the de-duplicated exposure log."""
    return sample_ratio_check(exposures_once(spark, data_dir))
