"""Test the ML models against brute-force references and held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from quotemill import schemas
from quotemill.models import anomalies, factors, forecasts, names, neighbours, sectors
from quotemill.models.profiles import ReturnProfiles, build_return_profiles
from quotemill.queries.audits_sql import MARKET_PREFIX_AUDIT
from quotemill.queries.common_sql import DAILY_PRICES, DAILY_RETURNS, TRADING_DAYS
from quotemill.sources.datasets import read_table, read_tables
from tests import awkward
from tests.building import at, create_df, collect_sorted_tuples
from tests.comparing import assert_same_rows, run_duckdb_query

CUTOFF = date(2024, 3, 1)


@pytest.fixture(scope="module")
def bars(spark, sample_dir):
    return read_table(spark, sample_dir, "daystocks")


@pytest.fixture(scope="module")
def profiles(bars):
    return build_return_profiles(bars)


@pytest.fixture(scope="module")
def exact_profiles(sample_dir) -> pd.DataFrame:
    days = sorted(
        run_duckdb_query(sample_dir, f"FROM {TRADING_DAYS}")["day"].to_pylist()
    )[-60:]
    returns = run_duckdb_query(sample_dir, f"FROM {DAILY_RETURNS}").to_pandas()
    pivoted = returns.pivot(index="cid", columns="day", values="daily_return").reindex(
        columns=days
    )
    pivoted = pivoted[
        (pivoted.count(axis=1) >= 40) & (pivoted.nunique(axis=1) > 1)
    ].fillna(0)
    centred = pivoted.sub(pivoted.mean(axis=1), axis=0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def _make_profiles(spark, vectors: np.ndarray) -> ReturnProfiles:
    rows = [(cid, 60, vector.tolist()) for cid, vector in enumerate(vectors)]
    return ReturnProfiles(
        create_df(spark, "cid BIGINT, returns BIGINT, profile ARRAY<DOUBLE>", rows),
        *vectors.shape,
    )


def test_profiles_are_centred_unit_vectors_of_recent_returns(profiles, exact_profiles):
    actual = profiles.rows.toPandas().sort_values("cid")
    assert list(actual.cid) == list(exact_profiles.index)
    np.testing.assert_allclose(np.stack(actual.profile), exact_profiles, atol=1e-12)


def test_factors_match_leading_singular_vectors(profiles, exact_profiles):
    actual = factors.factor_loadings(profiles).toPandas().sort_values("cid")
    assert sorted(actual.factor.unique()) == [1, 2, 3]
    for (_, rows), component in zip(
        actual.groupby("factor"), np.linalg.svd(exact_profiles).Vh, strict=False
    ):
        loadings = exact_profiles @ (component * np.sign(max(component, key=abs)))
        np.testing.assert_allclose(rows.loading, loadings, atol=1e-9)
        np.testing.assert_allclose(rows.explained, np.mean(loadings**2), atol=1e-9)


def test_factors_with_zero_explained_variance_are_dropped(spark):
    loadings_df = factors.factor_loadings(
        _make_profiles(spark, np.eye(5)[[1, 1]] * [[1], [-1]])
    )
    assert collect_sorted_tuples(loadings_df) == [(0, 1, 1, 1), (1, 1, -1, 1)]


def test_sector_clusters_are_compact_and_stable(profiles, exact_profiles):
    actual = sectors.infer_sectors(profiles).toPandas().set_index("cid").sort_index()
    assert list(actual.sector.unique()) == list(range(8))
    centroids = exact_profiles.groupby(actual.sector).mean().to_numpy()
    distances = ((exact_profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(actual)), actual.sector], atol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == actual.sector) >= 0.95
    assert (
        actual.distance.sum()
        <= 0.92 * ((exact_profiles - exact_profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 9])
def test_duplicate_profiles_do_not_produce_empty_sectors(spark, distinct):
    sectors_df = sectors.infer_sectors(
        _make_profiles(spark, np.eye(10)[[0] * 200 + list(range(distinct))])
    )
    assert collect_sorted_tuples(sectors_df.select("sector").distinct()) == [
        (sector,) for sector in range(min(distinct, 8))
    ]


def test_dense_profiles_get_separate_sectors_when_fewer_than_sector_count(spark):
    sectors_df = sectors.infer_sectors(
        _make_profiles(spark, np.random.default_rng(6).normal(size=(7, 60)))
    )
    assert collect_sorted_tuples(sectors_df.select("cid", "sector", "distance")) == [
        (cid, cid, 0) for cid in range(7)
    ]


def test_lsh_finds_correlated_pairs_with_high_recall_and_no_false_positives(at_scale):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(60, 30))
    vectors = np.vstack(
        [vectors, vectors + rng.normal(0, 0.4, vectors.shape), vectors[[0] * 12]]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_corr = np.triu(vectors @ vectors.T, 1)
    pairs = neighbours.find_correlated_pairs(
        _make_profiles(at_scale, vectors)
    ).collect()
    assert (
        len({(a, b) for a, b, _ in pairs})
        == len(pairs)
        >= 0.97 * np.sum(exact_corr >= 0.9)
    )
    assert all(
        corr >= 0.9 and corr == pytest.approx(exact_corr[a, b]) for a, b, corr in pairs
    )


def test_range_forecast_outperforms_naive_baseline(bars, sample_dir):
    forecast = forecasts.forecast_daily_range(bars, CUTOFF)
    reference_sql = f"""
        SELECT *, lag(actual) OVER company AS baseline FROM (
            SELECT cid, date::DATE AS day, 2 * (max(high) - min(low)) / (max(high) + min(low)) AS actual
            FROM daystocks WHERE cid <> -1 AND 0 < low AND low <= high GROUP BY ALL
        ) WINDOW company AS (PARTITION BY cid ORDER BY day)
        QUALIFY row_number() OVER company > 20 AND day >= '{CUTOFF}'"""
    assert_same_rows(
        forecast.rows.drop("predicted"), run_duckdb_query(sample_dir, reference_sql)
    )
    pdf = forecast.rows.toPandas()
    assert (pdf.predicted >= 0).all()
    assert forecast.quality["model_error"] == pytest.approx(
        (pdf.predicted - pdf.actual).abs().mean()
    )
    assert (
        forecast.quality["model_error"]
        <= 0.92 * (pdf.baseline - pdf.actual).abs().mean()
    )


def test_band_exit_probabilities_meet_auc_and_calibration_thresholds(bars, sample_dir):
    forecast = forecasts.predict_band_exit(bars, CUTOFF)
    reference_sql = f"""
        SELECT cid, day,
               abs(price - avg(price) OVER recent) > 2 * stddev_samp(price) OVER recent + price / 1e6 AS outside
        FROM {DAILY_PRICES} WINDOW recent AS (PARTITION BY cid ORDER BY day ROWS 19 PRECEDING)
        QUALIFY row_number() OVER (PARTITION BY cid ORDER BY day) > 20 AND day >= '{CUTOFF}'"""
    assert_same_rows(
        forecast.rows.drop("probability"), run_duckdb_query(sample_dir, reference_sql)
    )
    pdf = forecast.rows.toPandas()
    auc = np.mean(
        pdf.probability[pdf.outside].to_numpy()[:, None]
        > pdf.probability[~pdf.outside].to_numpy()
    )
    assert auc >= 0.7
    assert forecast.quality["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert pdf.probability.mean() == pytest.approx(pdf.outside.mean(), abs=0.05)


@pytest.mark.parametrize(
    ("model", "column"),
    [
        (forecasts.forecast_daily_range, "predicted"),
        (forecasts.predict_band_exit, "probability"),
    ],
)
def test_forecast_has_no_lookahead_bias(spark, awkward_dir, model, column):
    bars = read_table(spark, awkward_dir, "daystocks")
    perturbed_df = bars.selectExpr(
        "date",
        "cid",
        "open",
        "low",
        *(
            f"if(date < '2024-03-12', {name}, 3 * {name}) AS {name}"
            for name in ("close", "high", "volume")
        ),
    )
    expected_df, actual_df = (
        model(df, CUTOFF).rows.where("day <= '2024-03-12'").select("cid", "day", column)
        for df in (bars, perturbed_df)
    )
    assert_same_rows(actual_df, expected_df, tolerance=1e-6)
    untrained_df = model(bars, date(2000, 1, 1)).rows
    for df in (expected_df, untrained_df):
        values = df.toPandas()[column]
        assert len(values) > 0 and np.isfinite(values).all() and (values >= 0).all()


def test_name_matching_agrees_with_isins_resolved_by_full_market_prefix(
    spark, sample_dir
):
    matches = names.match_company_names(
        *read_tables(spark, sample_dir, "snapshots", "listings", "markets")
    )
    ground_truth = run_duckdb_query(
        sample_dir,
        f"""WITH candidates AS (
                SELECT * FROM listings WHERE name IS NOT NULL AND isin IS NOT NULL AND ticker IS NOT NULL
            )
            SELECT symbol, q.name, list(DISTINCT c.isin) AS isins
            FROM snapshots q JOIN ({MARKET_PREFIX_AUDIT}) a USING (symbol) LEFT JOIN candidates c ON c.ticker = a.ticker
            WHERE q.name IS NOT NULL AND split_ticker NOT IN (SELECT ticker FROM candidates) GROUP BY ALL""",
    )
    true_isins = {
        (row["symbol"], row["name"]): row["isins"] for row in ground_truth.to_pylist()
    }
    actual = matches.rows.collect()
    assert sorted(row[:2] for row in actual) == sorted(true_isins)
    assert all(
        (row.isin is None) == (row.score is None) and 0 <= (row.score or 0) <= 1
        for row in actual
    )
    listed_correct = [
        row.isin in true_isins[row[:2]]
        for row in actual
        if true_isins[row[:2]] != [None]
    ]
    unlisted_correct = [
        row.isin is None for row in actual if true_isins[row[:2]] == [None]
    ]
    assert (
        matches.listed_found == pytest.approx(np.mean(listed_correct))
        and np.mean(listed_correct) >= 0.85
    )
    assert (
        matches.unlisted_refused == pytest.approx(np.mean(unlisted_correct))
        and np.mean(unlisted_correct) >= 0.7
    )


def test_name_matching_avoids_pairwise_comparison_for_hot_ticker(spark):
    # These synthetic names share a ticker and first word, so pairwise matching would take ten billion comparisons.
    funds_df = spark.range(100_000, 200_000)
    matches = names.match_company_names(
        funds_df.selectExpr("'1rPA' AS symbol", "concat('FUND ', id) AS name"),
        funds_df.selectExpr(
            "'A' AS ticker",
            "concat('X', id) AS isin",
            "concat('Fund ', id, ' SA') AS name",
        ),
        create_df(spark, schemas.MARKETS, []),
    )
    assert matches.spellings == [names.NameVariant(), names.NameVariant(" sa")]


def test_name_variants_are_learned_from_known_matches(spark):
    snapshot_names = [
        ("4qPA", "ONE"),
        ("4qPB", "A RATHER LONG NAME"),
        ("KK77-C", " Crème-Brûlée "),
        ("KK77-C", "CRÈME - BRULEE"),
    ]
    snapshot_names += [
        ("KK77-D", "QUITE ANOTHER THING"),
        ("KK77-E", "ONE MORE"),
        ("KK77-F", "!"),
    ]
    listing_names = {
        "A": "ONE GMBH",
        "B": "A RATHER LO",
        "C": "creme brulee GmbH",
        "D": "QUITE ANOTH",
        "G": "?",
    }
    matches = names.match_company_names(
        create_df(
            spark,
            schemas.SNAPSHOTS,
            [{"symbol": symbol, "name": name} for symbol, name in snapshot_names],
        ),
        create_df(
            spark,
            schemas.LISTINGS,
            [
                {"ticker": ticker, "isin": f"X{ticker}", "name": name}
                for ticker, name in listing_names.items()
            ],
        ),
        create_df(spark, schemas.MARKETS, awkward.MARKETS),
    )
    assert {names.NameVariant(" gmbh"), names.NameVariant(width=11)} <= set(
        matches.spellings
    )
    assert [
        isin for _, isin in collect_sorted_tuples(matches.rows.select("symbol", "isin"))
    ] == ["XC", "XC", "XD", None, None]


def test_daily_anomalies_are_scored_against_per_company_baseline(spark):
    rng = np.random.default_rng(9)
    bars = []
    ticks = []
    for cid, volatility in ((1, 0.005), (2, 0.15), (3, 0.0)):
        price = 100.0
        for day_index in range(80):
            day = at("2024-01-01") + timedelta(days=day_index)
            price *= (
                1.12
                if day_index == 40 and cid < 3
                else np.exp(rng.uniform(-volatility, volatility))
            )
            volume = 1e7 if (cid, day_index) == (2, 50) else rng.uniform(900, 1100)
            bars.append(
                {
                    "date": day,
                    "cid": cid,
                    "close": price,
                    "high": price * 1.01,
                    "low": price,
                    "volume": volume,
                }
            )
            ticks += (
                [(day, cid, price, 1)]
                * (90 if (cid, day_index) == (3, 60) else 5)
                * (cid > 1)
            )
    scored_df = anomalies.score_daily_anomalies(
        create_df(spark, schemas.BARS, bars), create_df(spark, schemas.TICKS, ticks)
    )
    assert scored_df.where("score >= 0").count() == len(bars)
    flagged_df = scored_df.where("unusual").selectExpr(
        "cid", "dayofyear(day) - 1", "cause"
    )
    assert collect_sorted_tuples(flagged_df) == [
        (1, 40, "return"),
        (2, 50, "volume"),
        (3, 60, "activity"),
    ]


def test_correlated_pairs_are_independent_of_tile_width(spark, at_scale):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(60, 30)), 2, axis=0) + rng.normal(
        0, 0.3, (120, 30)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    wide_tile_pairs, narrow_tile_pairs = (
        collect_sorted_tuples(
            neighbours.find_correlated_pairs(
                _make_profiles(session, vectors), miss_rate=0.5
            ).drop("corr")
        )
        for session in (spark, at_scale)
    )
    assert wide_tile_pairs == narrow_tile_pairs != []


@pytest.mark.parametrize("days", [20, 21, 23])
def test_forecast_reports_method_and_warns_on_insufficient_training_data(
    spark, caplog, days
):
    expected_method = (
        "linear regression" if days > forecasts.WARM_UP_DAYS else "last month's level"
    )
    start = at(CUTOFF.isoformat()) - timedelta(days)
    base_bar = {"cid": 1, "close": 5, "low": 4, "volume": 1}
    rows = [
        base_bar | {"date": start + timedelta(day), "high": 6 + day % 3}
        for day in range(30)
    ]
    forecast = forecasts.forecast_daily_range(
        create_df(spark, schemas.BARS, rows), CUTOFF
    )
    assert forecast.quality["method"] == expected_method and np.isfinite(
        forecast.quality["model_error"]
    )
    assert ("to learn from" in caplog.text) == (days == 20)
    assert (
        forecasts.predict_band_exit(
            create_df(spark, schemas.BARS, rows), CUTOFF
        ).quality["method"]
        == "fixed curve"
    )
    assert "both outcomes" in caplog.text
