"""Fleet figures on a made-up fleet in which one turbine reports far more often than the others."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustlake.analytics.limits import compute_sensor_limits
from gustlake.operators.percentiles import exact_percentiles
from gustlake.operators.sliding import Earliest, Latest, Total, with_window_aggregates
from gustlake.plans.fleet import queries
from tests.comparing import assert_matches_sql, assert_rows
from tests.samples import make_df, message_bronze, make_record

VALUES = (
    st.integers(-(2**62), 2**62)
    | st.integers(-5, 5)
    | st.integers(2**21 - 2, 2**21 + 2)
)

# Times around 1970 that lie on, or a microsecond beside, a multiple of nine seconds.
MICROSECONDS = st.builds(
    lambda steps, beside: steps * 9_000_000 + beside,
    st.integers(-600, 600),
    st.integers(-1, 1),
)


@pytest.fixture(scope="module")
def busy_fleet(spark, tmp_path_factory) -> str:
    chance, records = random.Random(3), []
    for turbine, pauses in (
        ("busy", [0, 0.1, 0.5, 1]),
        ("slow", [10, 10, 10, 60, 200]),
    ):
        minute, status = -200, "FAULT"
        for _ in range(1500 if turbine == "busy" else 150):
            minute += chance.choice(pauses)
            if chance.random() < (0.01 if turbine == "busy" else 0.3):
                status = chance.choice(
                    ["OK", "WARN", "FAULT", "FAULT", "SERVICE", None]
                )
            values = {
                "nacelle_temp_c": chance.choice([20.5, 21.25] * 9 + [31.0, 45.0, None]),
                "power_output_kw": chance.paretovariate(1),
            }
            records.append(
                make_record(minute, device_id=turbine, status=status, **values)
            )
    folder = tmp_path_factory.mktemp("busy_fleet")
    message_bronze(spark, records).write.parquet(f"{folder}/hub_bronze.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "plan",
    [
        queries.daily_energy_availability,
        queries.fault_episodes,
        queries.temperature_spikes,
        queries.ten_minute_series,
        queries.sensor_limits_clipping,
    ],
)
def test_splitting_a_busy_turbine_changes_no_result(spark, busy_fleet, plan):
    assert_matches_sql(plan(spark, busy_fleet), plan.__name__, busy_fleet)


@given(times=st.lists(MICROSECONDS, min_size=50, unique=True))
@example(
    times=[0, 1, 1_800_000_000, 1_800_000_001, -1_800_000_000, 17_999_999, 18_000_000]
)
def test_sliding_figures_equal_a_look_at_every_pair(spark, times):
    length = timedelta(minutes=30)
    epoch = datetime.fromtimestamp(0, UTC)
    instants = [epoch + timedelta(microseconds=time) for time in times]

    def described(window: list[datetime]) -> tuple:
        return len(window), min(window, default=None), max(window, default=None)

    expected = [
        (
            turbine,
            own,
            *described([other for other in instants if own - length <= other < own]),
            *described([other for other in instants if own < other <= own + length]),
        )
        for turbine in ("busy", "plain")
        for own in instants
    ]
    values = {Total: F.lit(1), Earliest: F.col("event_ts"), Latest: F.col("event_ts")}
    figures = {
        f"{kind.__name__}_{ahead}": kind(value, ahead)
        for ahead in (False, True)
        for kind, value in values.items()
    }
    readings = make_df(
        spark, "device_id string, event_ts timestamp", [row[:2] for row in expected]
    )
    assert_rows(with_window_aggregates(readings, length, figures), expected)


def test_a_sensor_whose_deviation_overflows_keeps_its_row(spark):
    records = [
        make_record(rotor_rpm=value) for value in (1.0, 2.0, 3.0, 1.7e308, 1.7e308)
    ]
    limits = compute_sensor_limits(message_bronze(spark, records)).filter(
        "measure_name = 'rotor_rpm'"
    )
    assert_rows(
        limits.select("clip_rounds", "kept_count", "dropped_count"), [(0, 5, 0)]
    )


@given(values=st.lists(VALUES, min_size=30))
@example(values=[-(2**63), 2**63 - 1])
@example(values=list(range(1, 21)))
def test_percentiles_are_exact(spark, values):
    groups = {"all": values, "one": values[:1]}
    rows = [
        (name, value) for name, members in groups.items() for value in (*members, None)
    ]
    expected = [
        (
            name,
            percent,
            len(members),
            sorted(members)[math.ceil(percent * len(members) / 100) - 1],
        )
        for name, members in groups.items()
        for percent in (50, 95, 100)
    ]
    delays = make_df(spark, "name string, delay bigint", rows)
    assert_rows(exact_percentiles(delays, ["name"], "delay", [50, 95, 100]), expected)
