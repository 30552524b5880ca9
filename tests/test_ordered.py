"""Running totals and dense indexes agree with a sequential computation."""

import random

import pandas as pd

from offerlens.functions.ordered import keyed_index, running_totals


def test_running_totals_match_cumsum(spark):
    rng = random.Random(11)
    rows = [(g, float(i), rng.randint(0, 9)) for g in ("a", "b") for i in rng.sample(range(5000), 900)]
    df = spark.createDataFrame(rows, "g string, x double, v long").repartition(5)
    got = running_totals(df, "x", ["v"], ["g"]).toPandas().sort_values(["g", "x"])
    ref = pd.DataFrame(rows, columns=["g", "x", "v"]).sort_values(["g", "x"])
    ref["cum_v"] = ref.groupby("g")["v"].cumsum()
    assert got["cum_v"].tolist() == ref["cum_v"].tolist()


def test_running_totals_descending(spark):
    df = spark.createDataFrame([(float(i), 1) for i in range(100)], "x double, v long")
    got = {r.x: r.cum_v for r in running_totals(df, "x", ["v"], descending=True).collect()}
    assert got[99.0] == 1 and got[0.0] == 100


def test_keyed_index_is_dense_per_group(spark):
    df = spark.createDataFrame([(f"k{i}", i % 3) for i in range(3000)], "k string, g int")
    out = keyed_index(df, "k", ["g"]).toPandas()
    for _, part in out.groupby("g"):
        assert sorted(part["idx"]) == list(range(len(part)))
