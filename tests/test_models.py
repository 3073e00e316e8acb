"""Check that each model beats a naive baseline on held-out shipments without target leakage."""

from __future__ import annotations

import numpy as np
import pytest

from quayflow.plans.layers.expected_sql import (
    PLANNED_MONTH,
    SILVER_CTES,
    TRANSIT_HOURS,
    hours_between_sql,
)
from quayflow.plans.models.bookings import (
    expected_shipment_cost,
    late_arrival_risk,
    transit_hours_estimate,
)
from quayflow.plans.models.forecast import lane_volume_forecast, forecast_network_volume
from quayflow.plans.models.regression import fit_and_predict
from quayflow.plans.models.segments import customer_clusters
from tests.support import (
    add_file,
    assert_same_rows,
    connect_duckdb,
    make_shipment,
    write_inputs,
)

PREDICTION_COLUMNS = {
    late_arrival_risk: "late_probability",
    transit_hours_estimate: "predicted_hours",
    expected_shipment_cost: "expected_cost_usd",
}


@pytest.fixture(scope="module")
def shipments(sample):
    return connect_duckdb(sample).sql(f"""WITH {SILVER_CTES}
        SELECT shipment_id, customer_id, origin_port, dest_port, service_level, total_cost_usd,
               distance_km::DOUBLE AS distance_km, {PLANNED_MONTH}::VARCHAR AS month,
               (actual_arrival_ts > planned_arrival_ts)::DOUBLE AS late, {TRANSIT_HOURS} AS transit,
               {hours_between_sql("planned_departure_ts", "planned_arrival_ts")} AS planned
        FROM silver""").df().set_index("shipment_id")


@pytest.fixture(scope="module")
def past(shipments):
    return shipments[shipments.month < "2025-10"]


@pytest.fixture(scope="module")
def future(shipments):
    return shipments[shipments.month >= "2025-10"].sort_index()


def collect_predictions(job, spark, source):
    return (
        job(spark, source).toArrow().to_pandas().set_index("shipment_id").sort_index()
    )


def test_late_risk_beats_destination_late_rate_baseline(spark, sample, past, future):
    result = collect_predictions(late_arrival_risk, spark, sample)
    np.testing.assert_array_equal(result.was_late, future.late)
    assert result.late_probability.between(0, 1).all()
    baseline = future.dest_port.map(past.groupby("dest_port").late.mean()).fillna(
        past.late.mean()
    )
    model_error, baseline_error = (
        ((predicted - future.late) ** 2).mean()
        for predicted in (result.late_probability, baseline)
    )
    assert model_error < 0.9 * baseline_error


def test_transit_estimate_beats_schedule_plus_median_delay_baseline(
    spark, sample, past, future
):
    result, future = collect_predictions(
        transit_hours_estimate, spark, sample
    ), future.dropna(subset="planned")
    np.testing.assert_allclose(result.transit_hours, future.transit)
    assert np.isfinite(result.predicted_hours).all()
    baseline = future.planned + (past.transit - past.planned).median()
    model_error, baseline_error = (
        (predicted - future.transit).abs().mean()
        for predicted in (result.predicted_hours, baseline)
    )
    assert model_error < 0.9 * baseline_error


def test_expected_cost_beats_flat_rate_baseline_and_flags_price_outliers(
    spark, sample, past, future
):
    result = collect_predictions(expected_shipment_cost, spark, sample)
    np.testing.assert_array_equal(result.total_cost_usd, future.total_cost_usd)
    baseline = future.distance_km * (past.total_cost_usd / past.distance_km).median()
    model_error, baseline_error = (
        (predicted / future.total_cost_usd - 1).abs().median()
        for predicted in (result.expected_cost_usd, baseline)
    )
    assert model_error < 0.5 * baseline_error
    median_cost = future.groupby(future.distance_km // 1000).total_cost_usd.transform(
        "median"
    )
    is_outlier = future.total_cost_usd > 5 * median_cost
    assert is_outlier.any()
    np.testing.assert_array_equal(result.overpriced, is_outlier)


def test_rare_category_in_high_cardinality_feature_affects_prediction(spark):
    train_df = spark.range(30_008).selectExpr(
        "string(id DIV 10) AS port", "int(id >= 30000) AS label"
    )
    scoring_df = train_df.where("port IN ('0', '3000')").distinct()
    predictions = dict(
        fit_and_predict(train_df, scoring_df, ["port"], []).drop("label").collect()
    )
    assert predictions == pytest.approx({"0": 0, "3000": 1}, abs=0.1)


def make_edge_case_bookings(**outcome):
    """Build bookings after the training cutoff with missing, unseen and extreme feature values."""
    common_fields = {
        "planned_departure_ts": "2025-10-01",
        "planned_arrival_ts": "2025-10-20",
        **outcome,
    }
    return [
        make_shipment("usual", **common_fields),
        make_shipment(
            "blank",
            **common_fields,
            service_level=None,
            container_type=None,
            distance_km=None,
        ),
        make_shipment(
            "unseen",
            **common_fields,
            origin_port="C",
            service_level="Drone",
            distance_km=-4,
        ),
        make_shipment(
            "absurd", **common_fields, weight_kg=float("nan"), distance_km=2_000_000_000
        ),
        make_shipment(
            "backwards",
            **{**common_fields, "planned_arrival_ts": "1900-01-01"},
            distance_km=None,
        ),
    ]


@pytest.mark.parametrize("job", PREDICTION_COLUMNS, ids=lambda job: job.__name__)
def test_predictions_are_finite_and_have_no_target_leakage(spark, tmp_path, job):
    history = [
        make_shipment(
            f"S{n}",
            dest_port="AB"[n % 2],
            distance_km=100 * n,
            total_cost_usd=[80.0 * n, 70.0 * n, float("inf"), -1.0, None][n % 5],
            actual_arrival_ts=f"2025-01-{18 + n % 5}",
        )
        for n in range(1, 30)
    ]
    outcomes = [
        {},
        {"actual_arrival_ts": "2026-01-01", "total_cost_usd": 9e9, "status": None},
    ]
    original, perturbed = (
        job(
            spark,
            write_inputs(
                tmp_path / str(n),
                raw_shipments=history + make_edge_case_bookings(**outcome),
            ),
        )
        .select("shipment_id", PREDICTION_COLUMNS[job])
        .toArrow()
        for n, outcome in enumerate(outcomes)
    )
    assert original.num_rows == 5
    assert np.isfinite(original[PREDICTION_COLUMNS[job]].to_numpy()).all()
    assert_same_rows(original, perturbed)


@pytest.mark.parametrize(
    "history", [[], [make_shipment("only")]], ids=["none", "one shipment"]
)
@pytest.mark.parametrize("job", PREDICTION_COLUMNS, ids=lambda job: job.__name__)
def test_predictions_handle_cold_start(spark, tmp_path, job, history):
    source = write_inputs(tmp_path, raw_shipments=history + make_edge_case_bookings())
    predictions = collect_predictions(job, spark, source)[PREDICTION_COLUMNS[job]]
    assert len(predictions) == 5
    assert np.isfinite(predictions).all()


def test_clusters_converge_with_lower_inertia_than_quartiles(spark, sample, shipments):
    result = (
        customer_clusters(spark, sample)
        .toArrow()
        .to_pandas()
        .sort_values("customer_id")
    )
    priced_by_customer = shipments.dropna(
        subset=["customer_id", "total_cost_usd"]
    ).groupby("customer_id")
    np.testing.assert_array_equal(result.shipments, priced_by_customer.size())
    np.testing.assert_allclose(
        result.avg_cost_usd, priced_by_customer.total_cost_usd.mean()
    )
    points = np.c_[np.log(result.shipments), result.express_share, result.avg_cost_usd]
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(4)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(points)), labels], distances.min(axis=1)

    assigned_distances, nearest_distances = compute_squared_distances(
        result.cluster.to_numpy()
    )
    assert (assigned_distances <= nearest_distances).mean() >= 0.99
    for feature in points.T:
        quartiles = feature.argsort(kind="stable").argsort() * 4 // len(points)
        assert assigned_distances.sum() < compute_squared_distances(quartiles)[0].sum()


@pytest.mark.parametrize("prices", [[], [1.0], [1.0, 1.0], [1.0, 1.0, 2.0]])
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, tmp_path, prices
):
    rows = [
        make_shipment(f"S{n}", customer_id=f"C{n}", total_cost_usd=p)
        for n, p in enumerate(prices)
    ]
    result = customer_clusters(spark, write_inputs(tmp_path, raw_shipments=rows))
    clusters = result.toArrow()["cluster"].to_pylist()
    assert len(clusters) == len(prices)
    assert set(clusters) == set(range(len(set(prices))))


def test_forecast_beats_last_month_baseline(spark, sample, shipments, past):
    lane_keys = ["origin_port", "dest_port"]
    result = (
        lane_volume_forecast(spark, sample).toArrow().to_pandas().astype({"month": str})
    )
    assert len(result) == 3 * past.groupby(lane_keys).ngroups
    counts = shipments.groupby([*lane_keys, "month"]).size()

    def get_shipment_counts(months):
        keys = zip(result.origin_port, result.dest_port, months)
        return np.array([counts.get(key, 0) for key in keys])

    np.testing.assert_array_equal(
        result.actual_shipments, get_shipment_counts(result.month)
    )
    model_error, baseline_error = (
        ((predicted - result.actual_shipments) ** 2).sum()
        for predicted in (
            result.forecast_shipments,
            get_shipment_counts(["2025-09-01"] * len(result)),
        )
    )
    assert model_error < 0.8 * baseline_error


def test_forecast_uses_only_data_before_cutoff(spark, tmp_path):
    history = [
        make_shipment(f"S{n}", planned_departure_ts=f"2025-0{n}-15") for n in (7, 8, 9)
    ]
    source = write_inputs(tmp_path, raw_shipments=history)
    original_forecast = (
        lane_volume_forecast(spark, source).drop("actual_shipments").toArrow()
    )
    assert original_forecast["forecast_shipments"].to_pylist() == pytest.approx(
        [1, 1, 1]
    )
    add_file(
        source,
        "raw_shipments",
        [*make_edge_case_bookings(), make_shipment("X", planned_departure_ts=None)],
    )
    assert_same_rows(
        lane_volume_forecast(spark, source).drop("actual_shipments"), original_forecast
    )


def test_network_forecast_captures_seasonality_and_growth():
    last_year = {month: 100 for month in range(-15, -3)} | {-11: 150}
    assert forecast_network_volume(
        last_year | {-3: 120, -2: 120, -1: 500}, 1
    ) == pytest.approx(180)
    assert forecast_network_volume({-3: 30, -1: 60}, 0) == 30
    assert forecast_network_volume({}, 0) == 0
