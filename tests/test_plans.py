"""Tests that check each built-in plan against its reference SQL or, failing that, its input."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest

from gustlake import plans
from gustlake.plans.expected import expand_fragments
from gustlake.plans.messages.queries import message_publish
from gustlake.plans.monitors.queries import approx_heavy_senders
from gustlake.telemetry import BLADE_PITCH, FIELDS, MEASURES
from tests.comparing import assert_rows, collect_rows, run_sql

QUERY_AREAS = {
    path.stem: path.parent.name for path in Path(plans.__file__).parent.glob("*/*.sql")
}


def test_published_messages_serialize_outbox_rows_as_strict_json(spark, tables):
    def decode_payload(payload: str) -> tuple:
        record = json.loads(payload, parse_constant=pytest.fail)
        numeric_fields = {
            name: float(record[name])
            for name in (*MEASURES, BLADE_PITCH)
            if name in record
        }
        return tuple(
            (record | numeric_fields).get(name) for name in (*FIELDS, BLADE_PITCH)
        )

    published_rows = collect_rows(message_publish(spark, tables))
    outbox_rows = collect_rows(run_sql("FROM turbine_outbox", tables))
    assert_rows([row[1:] for row in published_rows], outbox_rows)
    assert_rows([decode_payload(row[0]) for row in published_rows], outbox_rows)


def test_approx_heavy_senders_match_exact_counts_within_tolerance(spark, tables):
    sql = "WITH $messages SELECT device_id FROM messages WHERE device_id IS NOT NULL"
    exact_counts = Counter(
        sender for (sender,) in collect_rows(run_sql(expand_fragments(sql), tables))
    )
    total = exact_counts.total()
    actual_rows = collect_rows(approx_heavy_senders(spark, tables))

    heavy_hitters = {
        sender for sender, count in exact_counts.items() if count >= 0.05 * total
    }
    assert heavy_hitters and heavy_hitters <= {sender for sender, _, _ in actual_rows}
    for sender, estimate, reported_total in actual_rows:
        assert reported_total == total and exact_counts[sender] >= 0.04 * total
        assert estimate == pytest.approx(exact_counts[sender], abs=0.01 * total)
