"""Builders for small test inputs. All telemetry in the tests is synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gustlake.session import create_report_df
from gustlake.sources.datasets import TABLE_SCHEMAS
from gustlake.sources.stored_log import ENVELOPE_DDL, StoredLog
from gustlake.storage.locations import Location
from gustlake.storage.namespace import Namespace

START = datetime(2026, 3, 7, tzinfo=UTC)


def at_minute(minute: float) -> datetime:
    return START + timedelta(minutes=minute)


def make_record(minute: float = 0, **overrides: object) -> dict:
    """Build a valid reading with fields in column order, then apply any overrides."""
    return {
        "device_id": "WT-0001",
        "event_time": at_minute(minute).isoformat(),
        "wind_speed_mps": 8.5,
        "rotor_rpm": 12.0,
        "power_output_kw": 900.0,
        "nacelle_temp_c": 20.0,
        "status": "OK",
        **overrides,
    }


def make_json_line(minute: float = 0, **overrides: object) -> str:
    return json.dumps(make_record(minute, **overrides))


def make_envelope(
    offset: int, payload: str | bytes | None, partition: int = 0, minute: float = 0
) -> tuple:
    value = payload.encode() if isinstance(payload, str) else payload
    return None, value, "telemetry", partition, offset, at_minute(minute), 1


def make_healthy_envelopes(offsets: Iterable[int], partition: int = 0) -> list[tuple]:
    """Build envelopes of valid readings, with consecutive offsets one minute apart."""
    return [
        make_envelope(offset, make_json_line(offset), partition, offset)
        for offset in offsets
    ]


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return create_report_df(spark, rows, ddl)


def make_envelopes_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, ENVELOPE_DDL, rows)


def message_bronze(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    rows = [
        (*record.values(), 0, offset, START, START)
        for offset, record in enumerate(records)
    ]
    return make_df(spark, TABLE_SCHEMAS["hub_bronze"], rows)


def send(
    namespace: Namespace, envelopes: Iterable[tuple], log_name: str = "log"
) -> StoredLog:
    """Append the envelopes to a stored log as a single file."""
    log = StoredLog(namespace.folder / log_name)
    log.append(make_envelopes_df(namespace.spark, envelopes).coalesce(1))
    return log


def local_path(location: Location) -> Path:
    return Path(location.path.removeprefix("file:"))


def write_landing_files(
    namespace: Namespace, files: Mapping[str, str], modified_ts: datetime | None = None
) -> None:
    for name, text in files.items():
        path = local_path(namespace.landing) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        if modified_ts:
            os.utime(path, (modified_ts.timestamp(), modified_ts.timestamp()))
