import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.operators.stats import DECILES, describe_statistics, exact_quantiles, moments


def values_frame(spark, groups):
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs]
    return spark.createDataFrame(rows, "g string, v double")


def by_group(df):
    return {r["g"]: r for r in df.collect()}


def test_guards_and_corrections(spark):
    groups = {"one": [1], "two": [1, 2], "three": [1, 2, 4], "five": [1, 2, 3, 4, 10], "flat": [5, 5, 5, 5]}
    got = by_group(describe_statistics(values_frame(spark, groups), ["g"]))
    assert got["one"]["var"] is None and got["one"]["std"] is None and got["one"]["sem"] is None
    assert got["one"]["skew"] is None and got["one"]["kurt"] is None
    assert got["two"]["var"] == pytest.approx(0.5) and got["two"]["p25"] == pytest.approx(1.25)
    assert got["two"]["skew"] is None and got["two"]["kurt"] is None
    assert got["three"]["skew"] == pytest.approx(0.935220, abs=1e-6) and got["three"]["kurt"] is None
    five = got["five"]
    assert five["var"] == pytest.approx(12.5)
    assert five["sem"] == pytest.approx(1.581139, abs=1e-6)
    assert five["skew"] == pytest.approx(1.697056, abs=1e-6)
    assert five["kurt"] == pytest.approx(3.152, abs=1e-9)
    assert got["flat"]["skew"] == 0.0 and got["flat"]["kurt"] == 0.0 and got["flat"]["var"] == 0.0


def test_statistics_match_pandas(spark):
    rng = random.Random(5)
    groups = {
        "hot": [round(rng.gauss(100, 40), 2) for _ in range(3000)] + [7.0] * 500,
        "small": [round(rng.uniform(-5, 5), 2) for _ in range(17)],
        "neg": [-1.0, -1.0, -3.5, 0.0, 2.25, -0.0],
    }
    got = by_group(describe_statistics(values_frame(spark, groups), ["g"]))
    for g, vs in groups.items():
        s = pd.Series(vs)
        row = got[g]
        assert row["count"] == len(vs)
        for ours, theirs in [
            ("mean", s.mean()), ("min", s.min()), ("max", s.max()), ("var", s.var()), ("std", s.std()),
            ("sem", s.sem()), ("skew", s.skew()), ("kurt", s.kurt()),
            ("p25", s.quantile(0.25)), ("p50", s.quantile(0.5)), ("p75", s.quantile(0.75)),
        ]:
            assert row[ours] == pytest.approx(theirs, rel=1e-9, abs=1e-9), (g, ours)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.dictionaries(
        st.sampled_from(["a", "b", "c"]),
        st.lists(st.integers(-50, 50).map(float), min_size=1, max_size=60),
        min_size=1,
    ),
    st.integers(1, 9),
)
def test_exact_quantiles_at_any_resolution(spark, groups, resolution):
    got = exact_quantiles(values_frame(spark, groups), ["g"], DECILES, resolution).collect()
    assert len(got) == len(groups) * len(DECILES)
    for r in got:
        expected = float(np.quantile(np.array(groups[r["g"]]), r["p"], method="linear"))
        assert r["quantile"] == pytest.approx(expected, abs=1e-9)


def test_quantiles_of_a_hot_group(spark):
    rows = [("hot", float(i % 997)) for i in range(20000)] + [("cold", float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.p): r.quantile for r in exact_quantiles(df, ["g"], [0.1, 0.5, 0.99]).collect()}
    hot = np.array([v for g, v in rows if g == "hot"])
    for p in (0.1, 0.5, 0.99):
        assert got[("hot", p)] == pytest.approx(np.quantile(hot, p))
    plan = exact_quantiles(df, ["g"], [0.5])._jdf.queryExecution().executedPlan().toString()
    assert "percentile" not in plan.lower()


def test_moments_plan_has_no_python(spark):
    df = values_frame(spark, {"a": [1, 2, 3]})
    plan = moments(df, ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_quantiles_of_infinite_values(spark):
    inf = float("inf")
    df = spark.createDataFrame([("a", v) for v in (1.0, inf, inf, inf)], "g string, v double")
    assert exact_quantiles(df, ["g"], [0.5]).first().quantile == inf
