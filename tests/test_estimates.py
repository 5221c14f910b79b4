"""Tests for approximate aggregates against exact results, and for models on held-out readings."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from math import nan

import numpy as np
import pandas as pd
import pytest

from gustlake.analytics import models
from gustlake.operators.copies import deduplicate_readings
from gustlake.plans.audits.queries import approx_distinct_readings
from gustlake.plans.expected import expand_fragments
from gustlake.plans.fleet import queries
from gustlake.telemetry import MEASURE_RANGES, MEASURES
from tests.comparing import assert_rows, collect_rows, run_sql
from tests.odd_tables import write_with_edge_cases
from tests.samples import at_minute, message_bronze, make_record

KEY = ["device_id", "event_ts"]
SCORED_FROM = pd.Timestamp(queries.SCORING_CUTOFF)


@pytest.fixture(scope="module")
def fleet(data_dir, tmp_path_factory) -> str:
    """Write tables with enough rows for model training, plus edge cases."""
    fleet_dir = tmp_path_factory.mktemp("fleet")
    write_with_edge_cases(data_dir / "sf0.01", fleet_dir)
    return str(fleet_dir)


@pytest.fixture(scope="module")
def readings(fleet) -> pd.DataFrame:
    sql = """
        WITH $first_readings
        SELECT *, EXISTS (
            FROM readings later
            WHERE later.device_id = this.device_id AND later.status = 'FAULT'
              AND later.event_ts > this.event_ts
              AND later.event_ts <= this.event_ts + INTERVAL 1 HOUR
        ) AS faults_within_hour
        FROM readings this
    """
    return to_pandas(run_sql(expand_fragments(sql), fleet))


def to_pandas(result) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(result), columns=result.schema.names)


def filter_in_range(pdf: pd.DataFrame, *measures: str) -> pd.DataFrame:
    return pdf[
        np.all([pdf[name].between(*MEASURE_RANGES[name]) for name in measures], axis=0)
    ]


def join_one_to_one(result, expected_pdf: pd.DataFrame) -> pd.DataFrame:
    """Join a result to the expected readings, asserting exactly one row per reading."""
    joined_pdf = to_pandas(result).merge(
        expected_pdf,
        "outer",
        KEY,
        suffixes=("", "_given"),
        validate="1:1",
        indicator="found",
    )
    assert set(joined_pdf.found) == {"both"}
    return joined_pdf


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_approx_distinct_counts_are_within_five_percent(spark, fleet):
    sql = """
        WITH $messages
        SELECT coalesce(day::VARCHAR, 'all'), count(*), count(DISTINCT device_id),
               count(DISTINCT event_ts::VARCHAR || '/' || device_id)
        FROM (
            SELECT *, $instant AS event_ts, timezone('UTC', _eh_enqueued_ts)::DATE AS day
            FROM messages
        )
        GROUP BY ROLLUP (day)
    """
    exact_rows = sorted(collect_rows(run_sql(expand_fragments(sql), fleet)))
    approx_rows = sorted(collect_rows(approx_distinct_readings(spark, fleet)))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, fleet
):
    sql = f"""
        SELECT device_id, measure_name, list(measured ORDER BY measured)
        FROM (FROM hub_bronze UNION ALL BY NAME FROM file_bronze)
        UNPIVOT (measured FOR measure_name IN ({", ".join(MEASURES)}))
        WHERE device_id IS NOT NULL AND isfinite(measured) GROUP BY ALL
    """
    exact_rows = sorted(collect_rows(run_sql(sql, fleet)))
    approx_rows = sorted(collect_rows(queries.approx_measure_quantiles(spark, fleet)))
    for (*sensor_key, values), approx_row in zip(exact_rows, approx_rows, strict=True):
        assert approx_row[:3] == (*sensor_key, len(values))
        for quantile, value in zip((0.05, 0.5, 0.95), approx_row[3:], strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.01 * len(values) + 1
            assert value in values
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_regime_clusters_are_compact_and_points_match_nearest_centroid(
    spark, fleet, readings
):
    clustered_pdf = join_one_to_one(
        queries.operating_regimes(spark, fleet), filter_in_range(readings, *MEASURES)
    )
    features = clustered_pdf[list(MEASURES)] / [
        high - low for low, high in MEASURE_RANGES.values()
    ]
    centroids = features.groupby(clustered_pdf.regime).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]

    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(clustered_pdf)), clustered_pdf.regime
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= ((features - features.mean()) ** 2).to_numpy().sum() / 4
    )


def test_expected_power_outperforms_wind_bin_mean_baseline(spark, fleet, readings):
    valid_pdf = filter_in_range(readings, "wind_speed_mps", "power_output_kw")
    train_pdf = valid_pdf[
        (valid_pdf.event_ts < SCORED_FROM) & (valid_pdf.status == "OK")
    ]
    holdout_pdf = valid_pdf[valid_pdf.event_ts >= SCORED_FROM]
    scored_pdf = join_one_to_one(
        queries.expected_power_model(spark, fleet), holdout_pdf
    )
    assert scored_pdf.expected_power_kw.between(0, 3000).all()

    healthy_pdf = scored_pdf[scored_pdf.status == "OK"]
    bin_means = train_pdf.power_output_kw.groupby(
        train_pdf.wind_speed_mps // 0.5
    ).mean()
    baseline = (
        (healthy_pdf.wind_speed_mps // 0.5)
        .map(bin_means)
        .fillna(train_pdf.power_output_kw.mean())
    )
    model_mae = (
        (healthy_pdf.expected_power_kw - healthy_pdf.power_output_kw).abs().mean()
    )
    assert model_mae <= (baseline - healthy_pdf.power_output_kw).abs().mean()


def test_fault_risk_meets_auc_and_brier_score_thresholds_on_holdout(
    spark, fleet, readings
):
    examples_pdf = readings[readings.status.isin(["OK", "WARN"])]
    train_pdf = examples_pdf[
        examples_pdf.event_ts < SCORED_FROM - pd.Timedelta(hours=1)
    ]
    holdout_pdf = examples_pdf[examples_pdf.event_ts >= SCORED_FROM]
    scored_pdf = join_one_to_one(queries.fault_risk_model(spark, fleet), holdout_pdf)
    labels = scored_pdf.faults_within_hour
    risk = scored_pdf.fault_risk

    assert (scored_pdf.fault_follows == labels).all() and risk.between(0, 1).all()
    assert (
        compute_roc_auc(risk, labels)
        >= compute_roc_auc(scored_pdf.status == "WARN", labels) - 0.05
    )
    base_rate = train_pdf.faults_within_hour.mean()
    assert ((risk - labels) ** 2).mean() < ((base_rate - labels) ** 2).mean()


def test_wind_imputation_halves_mae_of_mean_baseline(spark, fleet):
    sql = """
        SELECT device_id, $instant AS event_ts,
               if(wind_speed_mps BETWEEN 0 AND 25, wind_speed_mps, NULL)
        FROM file_bronze
        WHERE event_ts IS NOT NULL
          AND rotor_rpm BETWEEN 0 AND 20 AND power_output_kw BETWEEN 0 AND 3000
    """
    result_df = queries.wind_speed_imputation(spark, fleet)
    assert_rows(
        result_df.drop("estimated_wind_mps"),
        collect_rows(run_sql(expand_fragments(sql), fleet)),
    )

    scored_pdf = to_pandas(result_df)
    is_holdout = scored_pdf.event_ts >= queries.WIND_TRAINING_CUTOFF
    measured = scored_pdf.measured_wind_mps[is_holdout]
    baseline = scored_pdf.measured_wind_mps[~is_holdout].mean()
    assert scored_pdf.estimated_wind_mps.between(0, 25).all()
    assert (scored_pdf.estimated_wind_mps - measured).abs().mean() <= (
        baseline - measured
    ).abs().mean() / 2


def test_clustering_separates_five_synthetic_regimes(spark):
    records = [
        make_record(
            minute, power_output_kw=minute % 5 * 700.0, nacelle_temp_c=20 + minute / 100
        )
        for minute in range(100)
    ]
    incomplete = [
        make_record(100, rotor_rpm=nan),
        make_record(101, rotor_rpm=None),
        make_record(device_id=None),
    ]
    deduped_df = deduplicate_readings(
        message_bronze(spark, [*records, *incomplete, *records])
    )
    regimes = [
        regime
        for *_, regime in sorted(
            collect_rows(models.cluster_operating_regimes(deduped_df))
        )
    ]
    assert sorted(regimes[:5]) == [0, 1, 2, 3, 4]
    assert regimes == regimes[:5] * 20


def test_holdout_data_does_not_leak_into_training(spark):
    def make_reading(step: int) -> dict:
        wind = float(step % 20)
        status = {8: "WARN", 9: "FAULT"}.get(step % 10, "OK")
        return make_record(
            step * 10, wind_speed_mps=wind, power_output_kw=wind * 100, status=status
        )

    def predict_at_cutoff(holdout_records: list[dict]) -> list[float]:
        bronze_df = message_bronze(
            spark, [*map(make_reading, range(306)), *holdout_records]
        )
        deduped_df = deduplicate_readings(bronze_df)
        cutoff = at_minute(3050)
        result_dfs = (
            models.predict_expected_power(deduped_df, cutoff),
            models.estimate_wind_speed(bronze_df, cutoff),
            models.fault_risk(deduped_df, cutoff),
        )
        return [df.where(df.event_ts == cutoff).first()[-1] for df in result_dfs]

    outliers = [
        make_record(minute, wind_speed_mps=wind, power_output_kw=power, status=status)
        for minute, (wind, power, status) in enumerate(
            [(5.0, 3000.0, "OK"), (25.0, 500.0, "OK"), (nan, None, "FAULT")] * 50,
            start=3051,
        )
    ]
    power, wind, risk = predict_at_cutoff(outliers)
    assert [power, wind, risk] == pytest.approx(predict_at_cutoff([]))
    assert [power, wind] == pytest.approx([500.0, 5.0])


@pytest.mark.parametrize("usable", [0, 1])
def test_models_handle_insufficient_training_data(spark, usable):
    invalid_record = make_record(1, wind_speed_mps=nan, rotor_rpm=None, status=None)
    bronze_df = message_bronze(spark, [invalid_record, *[make_record()] * usable])
    deduped_df = deduplicate_readings(bronze_df)
    cutoff = at_minute(-1)
    for result_df in (
        models.cluster_operating_regimes(deduped_df),
        models.predict_expected_power(deduped_df, cutoff),
        models.fault_risk(deduped_df, cutoff),
        models.estimate_wind_speed(bronze_df, cutoff),
    ):
        assert [row[-1] is not None for row in collect_rows(result_df)] == [
            True
        ] * usable
