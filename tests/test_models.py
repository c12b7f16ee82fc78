import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyspark.operators.facts import has_value
from tallyspark.operators.quality import approx_series_per_country, heavy_subtypes
from tallyspark.operators.stats import approx_segment_quartiles, group_values, sigma_clipped_means
from tallyspark.sources.tables import FACT_COLUMNS, read_billing_facts


@pytest.fixture(scope="module")
def facts(spark, data_root):
    return read_billing_facts(spark, f"{data_root}/sf0.01").cache()


def usable_pdf(facts):
    return facts.filter(has_value()).toPandas()


def test_approx_quartiles_within_rank_error(facts):
    pdf = usable_pdf(facts)
    for r in approx_segment_quartiles(facts).collect():
        vals = np.sort(pdf[pdf.segment == r.Segment].value.to_numpy())
        n = len(vals)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in set(vals)
            assert (vals < q).sum() <= (p + 0.01) * n and (vals <= q).sum() >= (p - 0.01) * n


def test_heavy_subtypes_thresholds(facts):
    pdf = usable_pdf(facts)
    n = len(pdf)
    counts = pdf.subtype.value_counts()
    got = {r.subtype: r.facts_estimate for r in heavy_subtypes(facts).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[s] >= 0.005 * n and abs(got[s] - counts[s]) <= 0.001 * n for s in got)


def test_series_per_country_within_five_percent(facts):
    pdf = usable_pdf(facts)
    pdf = pdf[pdf.subtype.fillna("").str.contains(r"(?:^|[^\w])[A-Z]{2}(?:$|[^\w])", regex=True)]
    keyed = pdf.fillna({"segment": "\0n", "period": "\0n", "bill_type": "\0n"})
    exact = keyed.drop_duplicates(["subtype", "segment", "period", "bill_type"]).groupby("subtype").size()
    got = {r.Countries: r.series_estimate for r in approx_series_per_country(facts).collect()}
    assert set(got) == set(exact.index)
    assert all(got[k] >= 1 and abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def brute_sigma_clip(values, k=3.0):
    kept, rounds = np.array(values, dtype=float), 0
    while len(kept) >= 2:
        m, s = kept.mean(), kept.std(ddof=1)
        nxt = kept[np.abs(kept - m) <= k * s]
        if len(nxt) == len(kept):
            break
        kept, rounds = nxt, rounds + 1
    std = kept.std(ddof=1) if len(kept) > 1 else None
    return len(kept), kept.mean(), std, rounds


def test_sigma_clipping_matches_brute_force(spark):
    rng = random.Random(3)
    groups = {
        "wide": [rng.gauss(0, 1) for _ in range(400)] + [25.0, -30.0, 60.0],
        "flat": [2.0] * 10,
        "single": [5.0],
        "pair": [1.0, 100.0],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    got = {r.g: r for r in sigma_clipped_means(spark.createDataFrame(rows, "g string, v double"), ["g"]).collect()}
    for g, vs in groups.items():
        kept, mean, std, rounds = brute_sigma_clip(vs)
        r = got[g]
        assert (r.kept, r.rounds) == (kept, rounds)
        assert r.mean == pytest.approx(mean)
        assert (r.std is None and std is None) or r.std == pytest.approx(std)


def _monthly_rows(pattern, months=48, trend=10.0):
    rows = []
    for i in range(months):
        y, m = 2014 + i // 12, i % 12 + 1
        rows.append((i, dt.datetime(y, m, 1), "Retail", "P1", "Countries", "DE", 1000.0 + trend * i + pattern[m - 1], dt.datetime(2020, 1, 1)))
    return rows


def test_sigma_clipping_of_a_long_tail(spark):
    rng = random.Random(9)
    heavy = [rng.lognormvariate(0, 1.2) for _ in range(3000)]
    rows = [("heavy", v) for v in heavy] + [("tiny", 1.0), ("tiny", 2.0), ("tiny", 50.0)]
    got = {r.g: r for r in sigma_clipped_means(spark.createDataFrame(rows, "g string, v double"), ["g"]).collect()}
    for g, vs in (("heavy", heavy), ("tiny", [1.0, 2.0, 50.0])):
        kept, mean, std, rounds = brute_sigma_clip(vs)
        assert (got[g].kept, got[g].rounds) == (kept, rounds)
        assert got[g].mean == pytest.approx(mean, rel=1e-9)
        assert got[g].std == pytest.approx(std, rel=1e-9)


def test_one_round_may_cut_a_hundred_thousand_values(spark):
    # 110,000 far values in 3 million: one round removes them all from one end
    near, far = 3_000_000, 110_000
    ids = spark.range(near + far).select(F.lit("g").alias("g"), F.when(F.col("id") < near, F.col("id") % 7).otherwise(1000.0).alias("v"))
    r = sigma_clipped_means(ids, ["g"]).first()
    assert (r.kept, r.rounds) == (near, 1) and r.mean == pytest.approx(3, abs=1e-4)


def test_sigma_clipping_on_real_values(spark, facts):
    from tallyspark.operators import stats

    got = {r.Segment: r for r in stats.sigma_clipped_means(group_values(facts, stats.SEGMENT), ["Segment"]).collect()}
    pdf = usable_pdf(facts)
    pdf = pdf[pdf.segment.notna()]
    for seg, part in pdf.groupby("segment"):
        kept, mean, std, rounds = brute_sigma_clip(part.value.to_list())
        r = got[seg]
        assert (r.kept, r.rounds) == (kept, rounds), seg
        assert r.mean == pytest.approx(mean, rel=1e-9)
        assert (r.std is None and std is None) or r.std == pytest.approx(std, rel=1e-9)
