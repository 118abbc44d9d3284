"""Test models and approximations against exact results, injected effects and holdout data."""

import json
import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from molinete.models.demand_index import compute_like_for_like_index
from molinete.models.least_squares import fit_least_squares
from molinete.models.prediction import SERIES_KEYS
from molinete.operators.joins import BROADCAST_SETTING
from molinete.plans.inputs import Inputs
from molinete.queries import demand, modelling
from molinete.queries.catalog import load_reference_sql
from molinete.schemas import PLACE, PLACE_DAY, ROUTE
from tests.comparison import assert_same_table, run_sql, run_sql_to_pandas
from tests.helpers import to_multiset, session_settings
from tests.odd_tables import make_edge_case_tables, make_ridership_row, write_tables

YEAR_DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
SHARE_COLUMNS = ["holiday_share", "season_share", "weather_share", "unknown_share"]


@pytest.fixture(scope="module")
def route_days(medium_dir):
    return run_sql_to_pandas(
        medium_dir, "SELECT *, isodow(fecha) AS weekday FROM route_days"
    )


def test_least_squares_recovers_coefficients_and_flags_dependent_terms(spark):
    rng = random.Random(1)
    feature_generators = {
        "free": lambda a: rng.random(),
        "constant": lambda a: 0.1,
        "collinear": lambda a: 0.3 * a - 1,
    }
    samples = [(name, rng.random()) for name in feature_generators for _ in range(50)]
    features = [(name, a, feature_generators[name](a)) for name, a in samples]
    rows = [(name, a, b, 5 + 2 * a - 3 * b) for name, a, b in features]
    df = spark.createDataFrame(rows, "name string, a double, b double, y double")
    fits = {
        row.name: row
        for row in fit_least_squares(df, ["name"], "y", ["a", "b"]).collect()
    }
    assert [fits[name].independent for name in feature_generators] == [
        True,
        False,
        False,
    ]
    assert fits["free"][3:] == pytest.approx((5, 2, -3))
    assert fits["constant"][3:] == pytest.approx((4.7, 2, 0))
    assert fits["collinear"][3:] == pytest.approx((8, 1.1, 0))


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_regression_matches_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features = ["constant", "tmax", "precip", "viento", "weekend", "is_holiday"]
    daily_trips = run_sql_to_pandas(
        data_dir, "SELECT *, 1 AS constant, weekday >= 6 AS weekend FROM place_days"
    )
    expected = {}
    for place, rows in daily_trips.dropna(subset=features).groupby(PLACE):
        coefficients, _, rank, _ = np.linalg.lstsq(
            rows[features].astype(float), rows.trips
        )
        if len(rows) >= 60 and rank == len(features):
            expected[place] = pytest.approx(
                (len(rows), *coefficients), rel=1e-7, abs=1e-7
            )
    fits = modelling.weather_demand_regression(spark, data_dir).collect()
    assert expected
    assert {fit[:2]: fit[2:] for fit in fits} == expected


def test_attribution_identifies_injected_causes(spark, tmp_path):
    place, holidays = ("P", "M"), {
        date(2024, 1, 1),
        date(2024, 1, 15),
        date(2024, 3, 2),
    }
    holidays |= {date(2024, 2, day) for day in (8, 9, 12, 21)}
    storm_days = set(YEAR_DAYS[70::23])
    strike_day = date(2024, 8, 7)

    def simulate_trips(day):
        seasonality = 1 + 0.1 * math.sin(day.toordinal() * 2 * math.pi / 366)
        return int(
            1000
            * seasonality
            * (0.3 if day in holidays | storm_days | {strike_day} else 1)
        )

    weather = [
        {
            "provincia": "P",
            "municipio": "M",
            "fecha": str(day),
            "precip": 40.0 * (day in storm_days),
        }
        for day in YEAR_DAYS
    ]
    data_dir = write_tables(
        tmp_path,
        ridership_raw=[
            make_ridership_row(day, place, simulate_trips(day)) for day in YEAR_DAYS
        ],
        weather_stored=weather,
        holiday_responses=make_edge_case_tables()["holiday_responses"],
    )
    shares = (
        modelling.attribute_demand_changes(spark, data_dir)
        .toPandas()
        .set_index("fecha")
    )
    assert shares[SHARE_COLUMNS].idxmax(axis=1).to_dict() == {
        **dict.fromkeys(holidays, "holiday_share"),
        **dict.fromkeys(storm_days, "weather_share"),
        strike_day: "unknown_share",
    }
    # Each drop has one injected cause, which must account for nearly all of it.
    assert shares[SHARE_COLUMNS].max(axis=1).between(0.8, 1.2).all()
    assert np.sort(shares[SHARE_COLUMNS].abs(), axis=1)[:, :-1].max() < 0.2


def test_attribution_covers_all_anomalies_and_shares_sum_to_one(spark, odd_dir):
    shares = modelling.attribute_demand_changes(spark, odd_dir)
    anomalies = demand.peaks_and_drops(spark, odd_dir)
    assert to_multiset(shares.select(*PLACE_DAY, "kind")) == to_multiset(
        anomalies.select(*PLACE_DAY, "kind")
    )
    assert np.allclose(shares.toPandas()[SHARE_COLUMNS].sum(axis=1, skipna=False), 1)


def test_predictions_outperform_weekday_mean_on_holdout_months(
    spark, medium_dir, tmp_path
):
    expected = run_sql_to_pandas(
        medium_dir,
        """
        SELECT *, coalesce(avg(seen) OVER (PARTITION BY empresa, linea, provincia, municipio,
                                                        isodow(fecha)),
                           avg(seen) OVER series) AS baseline
        FROM (SELECT *, if(fecha <= '2024-10-31', trips, NULL) AS seen
              FROM (SELECT empresa, linea, prov AS provincia, muni AS municipio, fecha,
                           sum(cantidad)::BIGINT AS trips
                    FROM rides GROUP BY 1, 2, 3, 4, 5)
              WHERE COLUMNS(*) IS NOT NULL)
        WINDOW series AS (PARTITION BY empresa, linea, provincia, municipio)
        QUALIFY count(seen) OVER series >= 28 AND fecha BETWEEN '2024-11-01' AND '2024-12-31'
        """,
    )
    predictions = modelling.predict_demand(
        spark, medium_dir, output_dir=str(tmp_path)
    ).toPandas()
    joined = predictions.merge(expected, on=[*SERIES_KEYS, "fecha", "trips"])
    assert len(joined) == len(predictions) == len(expected)
    assert np.isfinite(joined.predicted).all() and (joined.predicted >= 0).all()
    errors = {
        name: (joined[name] - joined.trips).abs().sum()
        for name in ("predicted", "baseline")
    }
    assert errors["predicted"] < errors["baseline"]
    report = json.loads((tmp_path / "demand_model" / "evaluation.json").read_bytes())
    assert report["summed_absolute_error"] == pytest.approx(errors)


@pytest.mark.parametrize(
    ("query", "last_day"),
    [
        (modelling.predict_demand, modelling.TRAIN_UNTIL),
        (modelling.forecast_route_demand, modelling.FORECAST_AFTER),
    ],
)
def test_models_handle_edge_case_series_without_data_leakage(
    spark, tmp_path, query, last_day
):
    series = {
        "steady": lambda day: 100 + day.weekday(),
        "idle": lambda day: 0,
        "negative": lambda day: -5,
        "mondays": lambda day: 50 if day.weekday() == 0 or day > last_day else None,
        "new": lambda day: 9 if day >= last_day else None,
    }

    def estimates(later_factor):
        rides = [
            make_ridership_row(
                day,
                ("P", "M"),
                trips_fn(day) * (later_factor if day > last_day else 1),
                ("E", name),
            )
            for name, trips_fn in series.items()
            for day in YEAR_DAYS
            if trips_fn(day) is not None
        ]
        df = query(
            spark, write_tables(tmp_path / str(later_factor), ridership_raw=rides)
        )
        return df.orderBy("linea", "fecha").toPandas().select_dtypes("float").to_numpy()

    predictions = estimates(later_factor=1)
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions >= 0).all()
    )
    assert predictions == pytest.approx(estimates(later_factor=10))


def test_forecasts_outperform_recent_mean_and_intervals_cover_most_days(
    spark, medium_dir, route_days
):
    recent = route_days[
        route_days.fecha.between(date(2024, 11, 20), date(2024, 12, 17))
    ]
    means = recent.groupby(ROUTE).trips.mean().rename("recent_mean").reset_index()
    forecasts = modelling.forecast_route_demand(spark, medium_dir).toPandas()
    assert len(forecasts) == len(forecasts.merge(means)) == 14 * len(means)
    assert set(forecasts.fecha) == set(YEAR_DAYS[-14:])
    assert forecasts.eval("0 <= low <= forecast <= high").all()

    joined = forecasts.merge(means).merge(route_days)
    error = (joined.forecast - joined.trips).abs().sum()
    assert error <= 0.8 * (joined.recent_mean - joined.trips).abs().sum()
    assert 0.7 <= joined.trips.between(joined.low, joined.high).mean() <= 0.9


def test_cluster_inertia_is_no_worse_than_weekend_share_quartiles(
    spark, medium_dir, route_days
):
    means = route_days.pivot_table("trips", ROUTE, "weekday")
    means = means[(means > 0).all(axis=1)]
    profiles = means.div(means.sum(axis=1), axis=0)
    actual = (
        modelling.cluster_route_profiles(spark, medium_dir).toPandas().set_index(ROUTE)
    )
    assert sorted(actual.index) == sorted(profiles.index)
    assert np.allclose(actual.weekend_share[profiles.index], profiles[6] + profiles[7])
    assert actual.groupby("cluster").weekend_share.mean().rank().tolist() == [
        1,
        2,
        3,
        4,
    ]

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    clusters = [group.to_numpy() for _, group in profiles.groupby(actual.cluster)]
    quartiles = np.array_split(
        profiles.loc[actual.sort_values("weekend_share").index].to_numpy(), 4
    )
    assert compute_inertia(clusters) <= compute_inertia(quartiles)


def test_clustering_groups_equal_profiles_and_excludes_incomplete_weeks(
    spark, tmp_path
):
    weeks = {
        "a": [5] * 7,
        "b": [10] * 7,
        "c": [1] * 5 + [9] * 2,
        "zero": [1] * 6 + [0],
        "d": [1],
    }
    rides = [
        make_ridership_row(day, ("P", "M"), trips, ("E", name))
        for name, week in weeks.items()
        for day, trips in zip(YEAR_DAYS, week)
    ]
    actual = modelling.cluster_route_profiles(
        spark, write_tables(tmp_path, ridership_raw=rides)
    )
    clusters = dict(actual.select("linea", "cluster").collect())
    assert clusters.keys() == {"a", "b", "c"}
    assert clusters["a"] == clusters["b"] < clusters["c"]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_route_counts_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = run_sql_to_pandas(
        data_dir,
        """
        SELECT prov, month, count(DISTINCT (empresa, linea))
        FROM (SELECT prov, month, empresa, linea FROM rides WHERE cantidad > 0)
        WHERE COLUMNS(*) IS NOT NULL
        GROUP BY prov, ROLLUP (month)
        """,
    )
    expected = {
        (province, month): pytest.approx(n, rel=0.03)
        for province, month, n in exact_counts.to_numpy()
    }
    actual = demand.approx_active_routes(spark, data_dir).collect()
    assert {row[:2]: row.routes for row in actual} == expected


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    groups = run_sql_to_pandas(
        data_dir,
        """
        SELECT tipo_transporte, month, list(cantidad) AS counts
        FROM rides WHERE fecha IS NOT NULL AND cantidad IS NOT NULL GROUP BY ALL
        """,
    )
    joined = pd.merge(
        demand.approx_trip_quantiles(spark, data_dir).toPandas(), groups, "outer"
    )
    assert len(joined) == len(groups)
    for row in joined.itertuples():
        assert row.n == len(row.counts)
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert value in row.counts
            assert (row.counts < value).sum() <= (quantile + 0.002) * row.n + 1
            assert (row.counts <= value).sum() >= (quantile - 0.002) * row.n - 1


def test_demand_index_matches_reference_with_broadcast_disabled(spark, odd_dir):
    with session_settings(spark, {BROADCAST_SETTING: "0"}):
        index = compute_like_for_like_index(Inputs(spark, odd_dir).ridership(), 2024)
    assert_same_table(
        index, run_sql(odd_dir, load_reference_sql("like_for_like_demand_index"))
    )
