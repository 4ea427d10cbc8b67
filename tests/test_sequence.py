"""The bucketed neighbour operator against a plain per-entity shift, on
random sequences whose entities span many buckets (and one entity that
holds most rows)."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bizlens.operators.sequence import with_neighbors


@pytest.mark.parametrize("seed,bucket_days", [(1, 1), (2, 7), (3, 30), (4, 100000)])
def test_matches_pandas_shift(spark, seed, bucket_days):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 9)}"
        rows.append((key, rnd.randint(0, 365), i, rnd.randint(0, 9)))
    df = spark.createDataFrame(rows, "k string, day int, id int, v int")
    got = with_neighbors(df, "k", ["day", "id"], ["v", "id"], bucket=F.floor(F.col("day") / bucket_days),
                         next_prefix="n_", prev_prefix="p_", position="pos").toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "day", "id", "v"]).sort_values(["k", "day", "id"])
    g = pdf.groupby("k")
    pdf["n_id"], pdf["p_id"] = g["id"].shift(-1), g["id"].shift(1)
    pdf["pos"] = g.cumcount() + 1
    want = pdf.set_index("id")
    got = got.set_index("id")
    for i, r in want.iterrows():
        assert got.loc[i, "pos"] == r["pos"]
        assert (pd.isna(got.loc[i, "n_id"]) and pd.isna(r["n_id"])) or got.loc[i, "n_id"] == r["n_id"]
        assert (pd.isna(got.loc[i, "p_id"]) and pd.isna(r["p_id"])) or got.loc[i, "p_id"] == r["p_id"]
