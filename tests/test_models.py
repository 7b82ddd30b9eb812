"""Tests for the ML models: holdout accuracy, data leakage and limited training data."""

import datetime
import math
import os
import statistics
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from landfall.plans.models import queries as models
from landfall.plans.models.destination import predict_destination_state
from landfall.plans.models.forecast import forecast_port_arrivals
from landfall.plans.models.stay_length import predict_stay_length
from tests.builders import (
    LABEL_COLUMNS,
    arrivals,
    frame,
    record,
    collect_sorted_rows,
    to_sas_date,
)
from tests.comparison import assert_same_rows, fetch_rows

JULY_START = datetime.date(2016, 7, 1)
AUGUST_ARRIVAL = {"arrdate": to_sas_date("2016-08-01")}


def expected_allocation(data_dir):
    query = "SELECT citizenship_code, addr_code FROM clean_immigration"
    counts = Counter(fetch_rows(data_dir, "clean_immigration", query))
    observed = {(c, s): n for (c, s), n in counts.items() if c != 0 and s is not None}
    estimates = observed
    for _ in range(20):
        by_country, by_state = Counter(), Counter()
        for (country, state), estimate in estimates.items():
            by_country[country] += estimate
            by_state[state] += estimate
        estimates = {
            (c, s): counts[c, s]
            + e * (counts[c, None] / by_country[c] + counts[0, s] / by_state[s])
            for (c, s), e in estimates.items()
        }
    return [(*cell, observed[cell], estimate) for cell, estimate in estimates.items()]


def test_allocation_matches_reference(spark, data_dir):
    result = models.allocate_incomplete_arrivals(spark, data_dir)
    assert_same_rows(result.collect(), expected_allocation(data_dir))


@pytest.mark.usefixtures("like_a_cluster")
def test_distributed_allocation_matches_reference(spark, awkward_dir):
    result = models.allocate_incomplete_arrivals(spark, awkward_dir)
    assert_same_rows(result.collect(), expected_allocation(awkward_dir))


def test_stay_length_model_beats_median_baseline(spark, sample_dir):
    stays = fetch_rows(
        sample_dir,
        "current_immigration_records, finished_stays",
        """SELECT record.arrival_date < '2016-07-01', cicid, days
           FROM current_immigration_records AS record LEFT JOIN finished_stays USING (cicid)
           WHERE record.arrival_date <> '1000-01-01'""",
    )
    median = statistics.median(
        days for is_training, _, days in stays if is_training and days is not None
    )
    result = collect_sorted_rows(models.predict_stay_length(spark, sample_dir))
    assert_same_rows(
        [row[:2] for row in result], [row[1:] for row in stays if not row[0]]
    )
    assert all(0 <= predicted < math.inf for _, _, predicted in result)

    actual, predicted = np.log1p([row[1:] for row in result if row[1] is not None]).T
    assert (
        np.abs(predicted - actual).mean()
        <= 0.8 * np.abs(math.log1p(median) - actual).mean()
    )


def test_stay_length_model_ignores_post_arrival_fields(spark):
    long_stay = {"visatype": "F1", "depdate": to_sas_date("2016-09-01")}
    post_arrival_fields = {
        "depdate": to_sas_date("2017-01-01"),
        "entdepd": "X",
        "dtadfile": "20170102",
    }
    arrivals_df = arrivals(
        spark,
        *(record(n, **(long_stay if n % 2 else {})) for n in range(40)),
        record(100, depdate=None, matflag=None, **AUGUST_ARRIVAL),
        record(101, **post_arrival_fields, **AUGUST_ARRIVAL),
        record(102, visatype="F1", **AUGUST_ARRIVAL),
        {"cicid": 103, **AUGUST_ARRIVAL},
    )
    days = dict(
        collect_sorted_rows(
            predict_stay_length(arrivals_df, JULY_START), "cicid", "predicted_days"
        )
    )
    assert days[100] == days[101] < days[103] < days[102]


@pytest.mark.parametrize(
    ("training", "expected"), [([], 0), ([record(1), record(2)], 10)]
)
def test_stay_length_model_handles_limited_training_data(spark, training, expected):
    result = predict_stay_length(
        arrivals(spark, *training, record(9, **AUGUST_ARRIVAL)), JULY_START
    )
    assert collect_sorted_rows(result, "predicted_days") == [(pytest.approx(expected),)]


def test_destination_model_beats_majority_class_baseline(spark, sample_dir):
    records = fetch_rows(
        sample_dir,
        "current_immigration_records, labels_in_force",
        """SELECT code IS NOT NULL AND arrival_date < '2016-07-01', cicid, code
           FROM current_immigration_records LEFT JOIN labels_in_force
               ON table_name = 'address_code' AND code = addr_code AND code <> '99'
           WHERE arrival_date <> '1000-01-01'""",
    )
    class_counts = Counter(state for is_training, _, state in records if is_training)
    result = collect_sorted_rows(models.predict_destination_state(spark, sample_dir))
    assert_same_rows(
        [row[:2] for row in result], [row[1:] for row in records if not row[0]]
    )
    assert {predicted for _, _, predicted in result} <= set(class_counts)

    labelled_rows = [row[1:] for row in result if row[1] is not None]
    accuracy = statistics.mean(
        actual == predicted for actual, predicted in labelled_rows
    )
    baseline = statistics.mean(
        actual == class_counts.most_common(1)[0][0] for actual, _ in labelled_rows
    )
    assert accuracy >= baseline + 0.15


def test_destination_model_backs_off_for_rare_or_unseen_features(spark):
    labels_df = frame(
        spark, LABEL_COLUMNS, [("address_code", n, s, s) for n, s in enumerate("ABC")]
    )
    trips = (
        [("P", 1, "A")] * 40
        + [("P", 2, "B")] * 20
        + [("P", 3, "B")]
        + [("Q", 1, "C")] * 50
    )
    test_features = [("P", 2), ("P", 3), ("P", 4), ("new", 1), (None, 1)]
    test_rows = [
        record(-n, i94port=p, i94res=r, i94addr="A", **AUGUST_ARRIVAL)
        for n, (p, r) in enumerate(test_features, 1)
    ]
    train_rows = [
        record(n, i94port=p, i94res=r, i94addr=s) for n, (p, r, s) in enumerate(trips)
    ]

    result = predict_destination_state(
        arrivals(spark, *train_rows, *test_rows), labels_df, JULY_START
    )
    assert [
        state for _, state in collect_sorted_rows(result, "-cicid", "predicted_state")
    ] == list("BAACC")
    untrained_result = predict_destination_state(
        arrivals(spark, *test_rows), labels_df, JULY_START
    )
    assert collect_sorted_rows(untrained_result, "predicted_state") == [(None,)] * 5


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.25), ("sf0.1", 0.9)])
def test_forecast_error_relative_to_seasonal_naive_baseline(spark, scale, allowed):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / scale)
    counts = Counter(
        fetch_rows(
            data_dir,
            "clean_immigration",
            """SELECT port_code, arrival_date[1:7] FROM clean_immigration
               WHERE port_code IS NOT NULL AND arrival_date <> '1000-01-01'""",
        )
    )
    expected = [
        (
            port,
            f"2016-{month}",
            counts[port, f"2016-{month}"],
            counts[port, f"2015-{month}"],
        )
        for port in {port for port, month in counts if month < "2016-10"}
        for month in (10, 11, 12)
    ]
    result = collect_sorted_rows(models.forecast_port_arrivals(spark, data_dir))
    assert_same_rows([row[:4] for row in result], expected)
    actual, last_year, forecast = np.array([row[2:] for row in result]).T
    assert (forecast >= 0).all()
    assert np.abs(forecast - actual).sum() <= allowed * np.abs(last_year - actual).sum()


def test_forecast_fits_seasonality_and_trend_and_ignores_outliers_and_future_data(
    spark,
):
    daily_counts_df = spark.range(731).selectExpr(
        "date_add(DATE'2015-01-01', int(id)) AS arrival_date",
        "int(50 * pow(1.2, id / 365) * (1 + 0.4 * cos(id / 58.1))) AS n",
    )
    seasonal_df = daily_counts_df.selectExpr(
        "'AAA' AS port_code", "arrival_date", "explode(sequence(1, n))"
    )
    spike_df = spark.range(3000).selectExpr("'AAA'", "DATE'2015-11-11'", "int(id)")
    inactive_port_df = spark.range(1).selectExpr("'OLD'", "DATE'1960-01-01'", "int(id)")
    arrivals_df = seasonal_df.union(spike_df).union(inactive_port_df)
    cutoff = datetime.date(2016, 10, 1)

    forecast_df = forecast_port_arrivals(arrivals_df, cutoff)
    result = collect_sorted_rows(
        forecast_df, "port_code", "month", "forecast", "actual"
    )
    forecasts, actual = ([row[column] for row in result] for column in (2, 3))
    assert forecasts[:3] == pytest.approx(actual[:3], rel=0.05)
    assert all(0 < forecast < 0.01 for forecast in forecasts[3:])
    history_only_df = forecast_port_arrivals(
        arrivals_df.filter("arrival_date < DATE'2016-10-01'"), cutoff
    )
    assert_same_rows(
        collect_sorted_rows(history_only_df, "port_code", "month", "forecast"),
        [row[:3] for row in result],
    )


def test_forecast_trains_on_full_history(spark):
    def forecast_by_port(early_q4_count):
        dates_df = spark.range(1735).selectExpr(
            "date_add(DATE'2012-01-01', int(id)) AS arrival_date"
        )
        daily_count_expr = f"IF(year(arrival_date) < 2014 AND month(arrival_date) > 9, {early_q4_count}, 10)"
        closed_port_expr = "IF(year(arrival_date) = 2012, array('OLD'), array())"
        ports_expr = f"array_repeat('AAA', {daily_count_expr}) || {closed_port_expr}"
        arrivals_df = dates_df.selectExpr(
            "arrival_date", f"explode({ports_expr}) AS port_code"
        )
        result = forecast_port_arrivals(
            arrivals_df, datetime.date(2016, 10, 1), horizon=1
        )
        return dict(collect_sorted_rows(result, "port_code", "forecast"))

    baseline = forecast_by_port(early_q4_count=10)
    assert baseline["AAA"] == pytest.approx(310, rel=0.02)
    assert 0 < baseline["OLD"] < 31
    assert forecast_by_port(early_q4_count=40)["AAA"] != pytest.approx(
        baseline["AAA"], rel=0.05
    )


def assert_compact_clusters(result, features, num_clusters, max_sse_ratio):
    """Check cluster order, distances and SSE for (*key, cluster, distance) rows and `features` by key."""
    assert sorted(row[:-2] for row in result) == sorted(features)
    points = np.array([features[row[:-2]] for row in result])
    cluster_ids, distances = (
        np.array([row[index] for row in result]) for index in (-2, -1)
    )
    centroids = np.array(
        [
            points[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(num_clusters)
        ]
    )
    assert list(centroids.mean(axis=1)) == sorted(centroids.mean(axis=1))
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[cluster_ids], axis=1)
    )
    assert (distances**2).sum() <= max_sse_ratio * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_cluster_cities(spark, sample_dir):
    cities = fetch_rows(
        sample_dir,
        "city_figures",
        """SELECT state_code, city, median_age, average_household_size,
                  foreign_born / total_population, number_veterans / total_population
           FROM city_figures WHERE total_population > 0""",
    )
    cities = [row for row in cities if None not in row]
    values = np.array([row[2:] for row in cities])
    scaled = (values - values.mean(axis=0)) / values.std(axis=0, ddof=1)
    features = {row[:2]: point for row, point in zip(cities, scaled, strict=True)}
    assert_compact_clusters(
        collect_sorted_rows(models.cluster_cities(spark, sample_dir)), features, 5, 0.35
    )


def test_cluster_site_climates(spark, sample_dir):
    sites = fetch_rows(
        sample_dir,
        "climate_normals",
        """SELECT country, city, latitude, longitude, list(normal ORDER BY calendar_month)
           FROM climate_normals GROUP BY ALL HAVING count(*) = 12""",
    )
    features = {row[:4]: row[4] for row in sites}
    zones = collect_sorted_rows(models.cluster_site_climates(spark, sample_dir))
    assert_compact_clusters(zones, features, 4, 0.4)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (models.predict_stay_length, "predicted_days"),
        (models.forecast_port_arrivals, "forecast"),
        (models.cluster_cities, "distance"),
        (models.cluster_site_climates, "distance"),
    ],
)
def test_models_return_finite_values_on_edge_case_data(
    spark, awkward_dir, query, column
):
    values = [
        value for (value,) in collect_sorted_rows(query(spark, awkward_dir), column)
    ]
    assert values and all(0 <= value < math.inf for value in values)
