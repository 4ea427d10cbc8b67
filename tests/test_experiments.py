"""Experiment analyses: DuckDB statements where SQL can state the result,
and brute-force NumPy/pandas computations for the statistical tests."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row

from bizlens.functions.stats import t_p_two_sided_value
from bizlens.operators import basics
from bizlens.plans import experiments as ex
from bizlens.sources import SCHEMAS
from tests.oracle import assert_same, duck


def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("query,sql", [
    (ex.experiment_exposure_rollup, ex.EXPERIMENT_EXPOSURE_ROLLUP_SQL),
    (ex.experiment_contamination, ex.EXPERIMENT_CONTAMINATION_SQL),
])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_matches_sql(spark, sf_small, query, sql, where):
    d = sf_small if where == "small" else odd_dir()
    assert_same(query(spark, d), d, sql)


def test_chi_square_fixture(spark):
    # 3,397 and 3,494 conversions out of 225,000 per arm: chi2 1.3866, p 0.238974
    arms = spark.createDataFrame([Row(
        experiment_id="X", experiment_name="x", c_n=225000, t_n=225000,
        c_conv=3397, t_conv=3494, c_clk=100, t_clk=100, c_rev_n=0, t_rev_n=0,
        c_rev_mean=None, t_rev_mean=None, c_rev_var=None, t_rev_var=None,
        c_rev_avg4=None, t_rev_avg4=None)],
        "experiment_id string, experiment_name string, c_n long, t_n long, c_conv long,"
        " t_conv long, c_clk long, t_clk long, c_rev_n long, t_rev_n long, c_rev_mean double,"
        " t_rev_mean double, c_rev_var double, t_rev_var double, c_rev_avg4 double,"
        " t_rev_avg4 double")
    r = ex.significance_report(arms, ["experiment_id"]).collect()[0]
    assert r.chi2_stat_conv == 1.3866
    assert r.p_conv == 0.238974
    assert r.p_revenue is None and r.t_stat_revenue is None
    assert r.verdict == "No significant difference"


def _t_tail_by_integration(t, df):
    # brute force: integrate the Student t density from |t| to a far bound
    x = np.linspace(abs(t), abs(t) + 60, 600001)
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    f = c * (1 + x * x / df) ** (-(df + 1) / 2)
    return 2 * np.trapezoid(f, x)


@pytest.mark.parametrize("t,df", [(0.5, 10.0), (1.96, 500.0), (-2.7, 37.5), (3.3, 4000.0)])
def test_t_tail(t, df):
    assert abs(t_p_two_sided_value(t, df) - _t_tail_by_integration(t, df)) < 1e-7


def test_report_against_pandas(spark, sf_small):
    got = {r.experiment_id: r for r in ex.experiment_report_of(spark, sf_small).collect()}
    _, rows = duck(sf_small, "SELECT DISTINCT * FROM exposures")
    df = pd.DataFrame(rows, columns=["user_id", "experiment_id", "experiment_name", "variant",
                                     "channel", "exposure_month", "clicked", "converted", "revenue"])
    df["arm"] = df["variant"].str.strip().str.lower()
    df = df[df["arm"].isin(["control", "treatment"])]
    assert set(got) == set(df["experiment_id"])
    for eid, g in df.groupby("experiment_id"):
        c, t = g[g.arm == "control"], g[g.arm == "treatment"]
        r = got[eid]
        assert r.n_control == len(c) and r.n_treatment == len(t)
        lift = (t.converted.mean() - c.converted.mean()) * 100
        assert abs(r.conv_lift_pp - round(lift, 4)) < 1.5e-4
        a, b = c.converted.sum(), len(c) - c.converted.sum()
        cc, d = t.converted.sum(), len(t) - t.converted.sum()
        if min(a, b, cc, d) >= 5:
            n = a + b + cc + d
            chi = n * (a * d - b * cc) ** 2 / ((a + b) * (cc + d) * (a + cc) * (b + d))
            assert abs(r.chi2_stat_conv - chi) < 1e-4
            assert abs(r.p_conv - math.erfc(math.sqrt(chi / 2))) < 1e-6
        else:
            assert r.p_conv is None
        rc, rt = c.revenue.dropna(), t.revenue.dropna()
        se = math.sqrt(rt.var() / len(rt) + rc.var() / len(rc)) if len(rc) > 1 and len(rt) > 1 else 0
        if len(rc) >= 30 and len(rt) >= 30 and se > 0:
            tt = (rt.mean() - rc.mean()) / se
            dfree = se ** 4 / ((rt.var() / len(rt)) ** 2 / (len(rt) - 1)
                               + (rc.var() / len(rc)) ** 2 / (len(rc) - 1))
            assert abs(r.t_stat_revenue - tt) < 1e-4
            assert abs(r.p_revenue - _t_tail_by_integration(tt, dfree)) < 2e-6
        else:
            assert r.t_stat_revenue is None and r.p_revenue is None
        ps = [p for p in (r.p_conv, r.p_ctr, r.p_revenue) if p is not None]
        assert r.min_p_value == (min(ps) if ps else 1.0)


def test_users_approx_close_to_exact(spark, sf_mid):
    got = ex.experiment_users_approx(spark, sf_mid).collect()
    _, rows = duck(sf_mid, "SELECT experiment_id, variant, count(DISTINCT user_id), count(*) "
                           "FROM exposures GROUP BY ALL")
    exact = {(a, b): (c, d) for a, b, c, d in rows}
    assert len(got) == len(exact)
    for r in got:
        users, n = exact[(r.experiment_id, r.variant)]
        assert r.exposures == n
        if users < 1000:
            assert r.approx_users == users
        else:
            assert abs(r.approx_users - users) <= 0.05 * users


def _row_level_fit(g):
    # brute force: Newton-Raphson on individual rows, no cell reduction
    chans = sorted(g.channel.unique())
    X = np.column_stack([np.ones(len(g)), (g.arm == "treatment").astype(float)]
                        + [(g.channel == ch).astype(float) for ch in chans[1:]])
    y = g.converted.to_numpy(float)
    b = np.zeros(X.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-X @ b))
        H = X.T @ (X * (p * (1 - p))[:, None])
        b = b + np.linalg.solve(H, X.T @ (y - p))
    p = 1 / (1 + np.exp(-X @ b))
    H = X.T @ (X * (p * (1 - p))[:, None])
    se = math.sqrt(np.linalg.inv(H)[1, 1])
    return b[1], math.erfc(abs(b[1] / se) / math.sqrt(2))


def test_adjusted_effect_against_row_level_fit(spark, sf_mid):
    got = {r.experiment_id: r for r in ex.experiment_adjusted_effect(spark, sf_mid).collect()}
    _, rows = duck(sf_mid, "SELECT DISTINCT * FROM exposures")
    df = pd.DataFrame(rows, columns=["user_id", "experiment_id", "experiment_name", "variant",
                                     "channel", "exposure_month", "clicked", "converted", "revenue"])
    df["arm"] = df["variant"].str.strip().str.lower()
    df = df[df["arm"].isin(["control", "treatment"])]
    checked = 0
    for eid, g in df.groupby("experiment_id"):
        r = got[eid]
        if r.coef_treatment is None:
            continue
        b1, p = _row_level_fit(g)
        assert abs(r.coef_treatment - b1) < 1e-6
        assert abs(r.wald_p - p) < 1e-6
        checked += 1
    assert checked > 0


def test_sample_ratio_check_against_python(spark, sf_small):
    got = {r.experiment_id: r for r in ex.experiment_sample_ratio_check(spark, sf_small).collect()}
    _, rows = duck(sf_small, "SELECT experiment_id, count(*) FILTER (WHERE lower(trim(variant)) = 'control'), "
                             "count(*) FILTER (WHERE lower(trim(variant)) = 'treatment') "
                             "FROM (SELECT DISTINCT * FROM exposures) GROUP BY 1")
    for eid, c, t in rows:
        n = c + t
        chi = ((c - n / 2) ** 2 + (t - n / 2) ** 2) / (n / 2)
        r = got[eid]
        assert (r.n_control, r.n_treatment) == (c, t)
        assert abs(r.chi2_stat - chi) < 1e-4
        assert abs(r.p_value - math.erfc(math.sqrt(chi / 2))) < 1e-6


def test_adjusted_effect_is_finite_unless_cells_are_separated():
    names = ["experiment_id", "treat", "channel", "n", "conv"]
    fit = lambda *cells: ex.fit_logistic_cells(pd.DataFrame([("e", *c) for c in cells], columns=names)).iloc[0]
    far = fit((0, "app", 431332, 26), (0, "web", 19972, 32), (0, "email", 223, 222),
              (1, "app", 2594, 29), (1, "web", 10785, 8), (1, "email", 538085, 170))
    assert np.isfinite([far.coef_treatment, far.odds_ratio, far.wald_p]).all()
    one_sided = fit((0, "a", 100, 0), (0, "b", 100, 30), (1, "a", 100, 20), (1, "b", 100, 40))
    assert np.isfinite(one_sided.coef_treatment)
    for cells in (((0, "a", 100, 0), (1, "a", 100, 20)),                                    # no control converts
                  ((0, "a", 100, 30), (1, "a", 100, 20), (0, "b", 50, 0), (1, "b", 50, 0)),  # nor a channel
                  ((0, "a", 100, 30), (1, "b", 100, 20))):                                   # arms never meet
        assert fit(*cells).isna().tolist() == [False, True, True, True]


def test_exposures_are_dealt_by_their_number(spark, tmp_path, monkeypatch):
    rows = [("u%d" % (i % 300), "E1", "banner", "control", "app", "2025-01", 1, i % 2, 1.0) for i in range(600)]
    spark.createDataFrame(rows, SCHEMAS["exposures"]).write.parquet(f"{tmp_path}/exposures.parquet")
    monkeypatch.setattr(basics, "ROWS_IN_A_PART", 10)
    once = ex.exposures_once(spark, str(tmp_path))
    assert once.rdd.getNumPartitions() == 60
    assert once.count() == 300
    assert ex.experiment_exposure_rollup(spark, str(tmp_path)).select("exposures", "users").collect() == [(300, 300)]
