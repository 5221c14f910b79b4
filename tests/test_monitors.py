"""Tests that streaming job results are independent of micro-batch boundaries and replays."""

from __future__ import annotations

import random
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from gustlake.plans.drills import InjectedFailure, fail_at
from gustlake.plans.expected import load_expected_sql
from gustlake.plans.inputs import stream_log_in_stages
from gustlake.sources.datasets import ENVELOPE_COLUMN_MAP, TABLE_SCHEMAS
from gustlake.sources.stored_log import StoredLog
from gustlake.storage.namespace import Namespace
from gustlake.streaming import delivery, monitors
from gustlake.streaming.message_ingest import ingest_messages
from tests.comparing import assert_rows, collect_rows, run_sql
from tests.samples import (
    at_minute,
    make_envelope,
    make_df,
    write_landing_files,
    make_json_line,
    send,
)

# Three batches of synthetic messages: (enqueue minute, turbine, event minute, status).
# Minute 0 is midnight.
BATCHES = [
    [
        (-50, "A", -50, "WARN"),
        (-20, "C", -20, "FAULT"),
        (-10, "C", -10, "FAULT"),
        (-5, "C", -5, "OK"),
        (10, "A", 10, "FAULT"),
        (10, "A", 10, "FAULT"),
        (80, "B", 80, "OK"),
    ],
    [
        (
            80,
            "B",
            0,
            "WARN",
        ),  # Not late: enqueued at the same time as the newer reading.
        (
            90,
            "A",
            -20,
            "WARN",
        ),  # Merges two sessions and matches an already stored fault.
        (91, "A", 10, "OK"),  # Updates an existing reading.
        (92, "C", -8, "OK"),  # These two readings retract an alert.
        (93, "C", -7, "OK"),
        (94, "B", 5000, "FAULT"),  # Device clock skew.
        (200, None, 200, "OK"),  # Only advances the log's latest enqueue time.
    ],
    [
        (201, "B", 19, "FAULT"),
        (202, "B", 20, "FAULT"),  # Exactly one hour behind in event time.
        (262, "B", 0, "WARN"),  # Resent after exactly one hour of inactivity.
        (263, "A", -80, "OK"),  # Moves the start of a session earlier.
        (264, "A", 10, "WARN"),
    ],
]

# Synthetic turbine D readings at the limits of the timestamp range, appended to every batch.
EXTREME_TIMESTAMP_EVENTS = [
    ("0001-01-01T00:00:00Z", "WARN"),
    ("0001-01-01T00:10:00Z", "FAULT"),
    ("9999-12-31T23:59:59-05:00", "FAULT"),
]

FILES = {
    "b.json": make_json_line(10, device_id="A"),
    "a.json": f"{make_json_line(10, device_id='A')}\n{make_json_line()}",
}

JOBS = {
    "stream_latest_state": monitors.latest_state,
    "stream_hourly_stats": monitors.hourly_stats,
    "stream_sliding_fault_rate": monitors.fault_rates,
    "stream_reporting_sessions": monitors.reporting_sessions,
    "stream_warning_to_fault": monitors.warned_faults,
    "stream_both_paths": partial(monitors.arrival_paths, files_per_batch=1),
    "stream_drop_resends": delivery.drop_resends,
    "stream_late_readings": delivery.late_readings,
    "stream_silence_alerts": delivery.silence_alerts,
}


@pytest.fixture(scope="module")
def log(spark) -> StoredLog:
    namespace = Namespace.fresh(spark, "monitored")
    offsets = iter(range(100))
    for batch in BATCHES:
        messages = [
            make_envelope(
                next(offsets),
                make_json_line(event_minute, device_id=turbine, status=status),
                minute=enqueue_minute,
            )
            for enqueue_minute, turbine, event_minute, status in batch
        ]
        for event_time, status in EXTREME_TIMESTAMP_EVENTS:
            payload = make_json_line(
                device_id="D", event_time=event_time, status=status
            )
            messages.append(make_envelope(next(offsets), payload, minute=batch[-1][0]))
        stored_log = send(namespace, messages)
    return stored_log


@pytest.fixture(scope="module")
def same_as_tables(spark, log, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("monitored")
    log.read().withColumnsRenamed(ENVELOPE_COLUMN_MAP).write.parquet(
        f"{folder}/hub_messages.parquet"
    )
    files = [(name, 1, at_minute(0), text) for name, text in FILES.items()]
    make_df(spark, TABLE_SCHEMAS["landing_files"], files).write.parquet(
        f"{folder}/landing_files.parquet"
    )
    return folder


def collect_with_epoch_micros(table: pa.Table) -> list[tuple]:
    """Collect rows with timestamps as epoch microseconds to avoid overflowing Python's datetime."""
    columns = [
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    return collect_rows(pa.table(columns, table.column_names))


@pytest.mark.parametrize("name", JOBS)
def test_restarted_job_matches_batch_query_over_full_log(
    namespace, log, same_as_tables, name
):
    write_landing_files(namespace, FILES)
    with pytest.raises(InjectedFailure):
        JOBS[name](namespace, log.stream(files_per_batch=1), after_write=fail_at(1))
    table = JOBS[name](namespace, log.stream(files_per_batch=1))

    expected = run_sql(load_expected_sql()[name], same_as_tables)
    assert expected.num_rows > 0
    result_df = namespace.spark.table(table.name)
    if "is_alert" in result_df.columns:
        result_df = result_df.filter("is_alert")
    actual = result_df.select(expected.column_names).toArrow()
    assert_rows(collect_with_epoch_micros(actual), collect_with_epoch_micros(expected))


@pytest.mark.parametrize(
    "per_batch, sizes", [(None, [[11], [17]]), (9, [[9, 2], [9, 8]])]
)
def test_growing_log_is_consumed_once_and_in_order(
    namespace, same_as_tables, per_batch, sizes
):
    actual_sizes = []
    for stream_df in stream_log_in_stages(
        namespace, str(same_as_tables), at_minute(85), per_batch
    ):
        actual_sizes.append(
            [batch.input_rows for batch in ingest_messages(namespace, stream_df)]
        )
        alerts_table = delivery.silence_alerts(namespace, stream_df)
    assert actual_sizes == sizes
    expected = run_sql(load_expected_sql()["stream_silence_alerts"], same_as_tables)
    assert_rows(alerts_table.read(), collect_rows(expected))


def test_lagging_partition_is_reconciled_or_raises_out_of_order_error(namespace):
    def make_message(offset, turbine, enqueue_minute):
        return make_envelope(
            offset,
            make_json_line(device_id=turbine),
            partition=offset // 10,
            minute=enqueue_minute,
        )

    send(namespace, [make_message(10, "slow", 0), make_message(0, "A", 100)])
    log = send(namespace, [make_message(11, "slow", 50)])
    assert (
        delivery.silence_alerts(namespace, log.stream(files_per_batch=1))
        .read()
        .isEmpty()
    )

    stream_df = send(namespace, [make_message(12, "A", 60)]).stream(files_per_batch=1)
    deduplicated_df = delivery.drop_resends(namespace, stream_df).read()
    assert_rows(
        deduplicated_df.select("device_id", "_eh_offset"), [("slow", 10), ("A", 12)]
    )
    for job in (delivery.silence_alerts, delivery.late_readings):
        with pytest.raises(delivery.OutOfOrderError, match="'A'"):
            job(namespace, stream_df)


def test_finds_heavy_hitters_with_more_turbines_than_counters(namespace):
    message_counts = {"early": 500, "": 1200, "just under": 399}
    frequent_senders = [
        turbine for turbine, count in message_counts.items() for _ in range(count)
    ]
    rare_senders = [f"WT-{number}" for number in range(10_000 - len(frequent_senders))]
    remaining_senders = [*frequent_senders[500:], *rare_senders, *[None] * 900]
    random.Random(1).shuffle(remaining_senders)
    for senders in (
        frequent_senders[:500],
        remaining_senders[:5000],
        remaining_senders[5000:],
    ):
        log = send(
            namespace,
            [
                make_envelope(0, make_json_line(device_id=turbine))
                for turbine in senders
            ],
        )

    with pytest.raises(InjectedFailure):
        delivery.count_senders(namespace, log.stream(files_per_batch=1), fail_at(1))
    counters_table = delivery.count_senders(namespace, log.stream(files_per_batch=1))

    heavy_hitters = collect_rows(delivery.find_heavy_hitters(counters_table))
    assert {turbine for turbine, _, _ in heavy_hitters} == {"early", ""}
    for turbine, estimate, total in heavy_hitters:
        assert total == 10_000
        assert (
            0
            <= message_counts[turbine] - estimate
            <= total * 2 / delivery.MAX_SENDER_COUNTERS
        )
    assert len(counters_table.read().first().counters) <= delivery.MAX_SENDER_COUNTERS
