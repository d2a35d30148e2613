"""Exact quantiles and ordinals against brute force, approximate summaries against their bounds."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lotline.operators.stats import exact_quantiles, ordinal_within
from lotline.queries import etl, reports
from lotline.queries.common import etl as etl_frames
from tests.conftest import data_root

FRACTIONS = {"q0": 0.0, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9, "q100": 1.0}

values = st.one_of(
    st.integers(-(10**6), 10**6).map(float),
    st.floats(-1e12, 1e12, allow_nan=False, allow_infinity=False),
    st.sampled_from([0.0, -0.0, 1e-300, -1e-300, 7000.0]),
)


def _brute(pdf: pd.DataFrame) -> dict:
    out = {}
    for key, grp in pdf.dropna(subset=["v"]).groupby("k", dropna=False):
        key = None if isinstance(key, float) and math.isnan(key) else key
        xs = np.sort(grp["v"].to_numpy())
        n = len(xs)
        row = {"n": n}
        for name, q in FRACTIONS.items():
            h = (n - 1) * q
            lo = math.floor(h)
            hi = min(lo + 1, n - 1)
            t = h - lo
            row[name] = xs[lo] if t == 0 else xs[lo] + t * (xs[hi] - xs[lo])
        out[key] = row
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot", None]), st.one_of(st.none(), values)), min_size=1, max_size=60))
def test_exact_quantiles_match_brute_force(spark, rows):
    pdf = pd.DataFrame(rows, columns=["k", "v"])
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.asDict() for r in exact_quantiles(df, ["k"], "v", FRACTIONS).collect()}
    want = _brute(pdf)
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key]["n"] == row["n"]
        for name in FRACTIONS:
            assert math.isclose(got[key][name], row[name], rel_tol=1e-9, abs_tol=1e-9), (key, name, got[key], row)


def test_exact_quantiles_skip_nan_and_split_a_hot_group(spark):
    rows = [("hot", float(i % 997)) for i in range(20000)] + [("hot", float("nan")), ("cold", 5.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", {"p50": 0.5, "p25": 0.25}).collect()}
    xs = np.array([i % 997 for i in range(20000)], dtype=float)
    assert got["hot"].n == 20000
    assert got["hot"].p50 == np.quantile(xs, 0.5)
    assert got["hot"].p25 == np.quantile(xs, 0.25)
    assert got["cold"].p50 == 5.0


def test_ordinal_within_matches_rank(spark):
    rows = [(g, i * 7 % 1001) for g in ("x", "y", None) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, o long").dropDuplicates(["g", "o"])
    got = ordinal_within(df, ["g"], "o").toPandas()
    got["want"] = got.groupby("g", dropna=False)["o"].rank(method="first").astype(int)
    assert (got["ordinal"] == got["want"]).all()
    assert len(got) == df.count()


def _rank_ok(sorted_vals: np.ndarray, value, q: float) -> bool:
    n = len(sorted_vals)
    lo = np.searchsorted(sorted_vals, value, side="left") + 1
    hi = np.searchsorted(sorted_vals, value, side="right")
    target_lo, target_hi = q * n - 0.01 * n - 1, q * n + 0.01 * n + 1
    return hi >= lo and hi >= target_lo and lo <= target_hi


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def mid_dir(request):
    return os.path.join(data_root(), request.param)


def test_approx_price_quantiles_within_rank_bounds(spark, mid_dir):
    loaded = etl_frames(spark, mid_dir).warehouse.select("make", "price").toPandas()
    got = reports.approx_price_quantiles(spark, mid_dir).toPandas()
    assert set(got["make"]) == set(loaded["make"])
    for row in got.itertuples():
        prices = np.sort(loaded.loc[loaded["make"] == row.make, "price"].to_numpy())
        assert row.n == len(prices)
        for name, q in reports.PRICE_QUANTILES.items():
            assert _rank_ok(prices, getattr(row, name), q), (row.make, name)


def test_approx_distinct_models_within_bounds(spark, mid_dir):
    rows = etl_frames(spark, mid_dir).rows.select("make", "model").toPandas()
    exact = rows.groupby("make")["model"].nunique()
    sizes = rows.groupby("make").size()
    got = reports.approx_distinct_models(spark, mid_dir).toPandas().set_index("make")
    for make, row in got.iterrows():
        want = exact[make]
        assert row.n_rows == sizes[make]
        assert abs(row.approx_models - want) <= max(0.05 * want, 1 if want < 20 else 0)


def test_approx_heavy_makes_bounds(spark, mid_dir):
    lines = pd.read_parquet(os.path.join(mid_dir, "listing_lines.parquet"), columns=["value"])
    data = lines[~lines["value"].str.startswith("make")]
    makes = data["value"].str.split(",", n=1).str[0]
    counts = makes.value_counts()
    n = len(data)
    got = reports.approx_heavy_makes(spark, mid_dir).toPandas().set_index("make")["approx_n"]
    for make, c in counts.items():
        if c >= 0.02 * n:
            assert make in got.index
        if c < 0.01 * n:
            assert make not in got.index
    for make, est in got.items():
        assert abs(est - counts[make]) <= 0.005 * n


def test_warehouse_rows_laws(spark, mid_dir):
    loaded = etl.listings_etl(spark, mid_dir)
    counts = etl.etl_stage_counts(spark, mid_dir).first()
    assert loaded.count() == counts.n_enriched
    assert counts.n_distinct == counts.n_unparseable + counts.n_parsed
    assert counts.n_priced == counts.n_valid + counts.n_invalid
    assert counts.n_valid == counts.n_unmatched + counts.n_enriched


def test_approximate_summary_keeps_its_rank_bounds(spark, odd_dir):
    from lotline.queries import profiling
    from lotline.queries.common import profile

    rows = profile(spark, odd_dir).select(*profiling.L.PROFILE_NUMERIC_COLUMNS).toPandas()
    for r in profiling.approx_describe_numeric(spark, odd_dir).collect():
        own = np.sort(rows[r.column_name].dropna().to_numpy(dtype=float))
        assert r.n == len(own) and r.min == own[0] and r.max == own[-1]
        assert r.mean == pytest.approx(own.mean()) and r.stddev == pytest.approx(own.std(ddof=1))
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            first, last = np.searchsorted(own, r[name], "left") + 1, np.searchsorted(own, r[name], "right")
            assert last >= first, "a quantile is a value of the column"
            assert first <= q * len(own) + 0.01 * len(own) + 1 and last >= q * len(own) - 0.01 * len(own) - 1
