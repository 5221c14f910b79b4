"""Synthetic edge-case rows for the source tables, some deliberately malformed."""

from __future__ import annotations

import json
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import at_minute, make_json_line, make_record

BIG_OFFSET = 2**40

EDGE_CASE_TEXTS = [
    "{}",
    "null",
    "7",
    "turbine rebooting",
    f"[{make_json_line(1)}]",
    f"{make_json_line(2)}]",
    f"{make_json_line(3)} {make_json_line(4)}",
    make_json_line(5)[:-9],
    make_json_line(6).replace('"', "'"),
    make_json_line(7, wind_speed_mps=nan),
    make_json_line(8, wind_speed_mps="NaN", rotor_rpm="-Infinity"),
    make_json_line(9, wind_speed_mps="+INF"),
    make_json_line(10, wind_speed_mps="7.5"),
    make_json_line(11, wind_speed_mps={"gust": 3}, status=None),
    make_json_line(12, wind_speed_mps=True, Status="WARN", always_null=None),
    make_json_line(13)[:-1] + ', "status": "FAULT"}',
    make_json_line(14, device_id=7),
    make_json_line(15, device_id=""),
    make_json_line(16, device_id=' wt-0001 "Süd" \\'),
    make_json_line(17, event_time="2026-03-07T05:47:00+05:30"),
    make_json_line(17, event_time="2026-03-07T00:17:00.000Z", status="WARN"),
    make_json_line(18, event_time="2026-02-30T00:00:00Z"),
    make_json_line(19, event_time="2026-03-07T00:19:00"),
    make_json_line(20, event_time="1969-12-31T23:59:59.5Z"),
    make_json_line(21, event_time="2099-01-01T00:00:00Z"),
    make_json_line(22, _ingest_ts="yesterday", _source_file="elsewhere"),
    make_json_line(47, status="FAULT"),
    make_json_line(47.001, status="FAULT"),
]

EDGE_CASE_RECORDS = [
    dict.fromkeys(make_record()),
    make_record(
        0,
        wind_speed_mps=nan,
        rotor_rpm=inf,
        power_output_kw=-inf,
        nacelle_temp_c=-999.0,
    ),
    make_record(0, wind_speed_mps=None, status=None),
    make_record(
        0,
        wind_speed_mps=25.0,
        rotor_rpm=0.0,
        power_output_kw=3000.0,
        nacelle_temp_c=-10.0,
    ),
    make_record(10, device_id=None),
    make_record(10, device_id="", status="ok"),
    make_record(10, device_id="WT-0001\n"),
    make_record(20, event_time="2026-03-06T19:20:00-05:00", status="FAULT"),
    make_record(30, event_time="2026-03-07T24:00:00Z"),
    make_record(40, event_time="1969-12-31T23:59:59.5Z", status="FAULT"),
    make_record(50, nacelle_temp_c=20.25, status="FAULT"),
    make_record(55, nacelle_temp_c=-0.25),
    make_record(60, nacelle_temp_c=60.0, status="FAULT"),
]

EDGE_CASE_RESCUED_DATA = [
    "",
    "{}",
    "[1]",
    '{"wind_speed_mps":" 7,5 ","STATUS":"OK","Status":"WARN"}',
    '{"wind_speed_mps":"1","wind_speed_mps":"2"}',
    '{"Rotor_Rpm":1e1,"power_output_kw":"1e3","Device_Id":7}',
]


def write_with_edge_cases(
    source_dir: Path, target_dir: Path, flooded: bool = False
) -> None:
    """Copy the tables and append edge cases. If `flooded`, a third of the rows duplicate one reading."""
    for table_name, rows in _edge_case_rows().items():
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        if flooded:
            rows += _duplicate_rows(table_name, rows[-1], table.num_rows // 2)
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{table_name}.parquet"
        )


def _duplicate_rows(table_name: str, row: dict, count: int) -> list[dict]:
    if table_name == "hub_messages":
        return [row | {"msg_offset": row["msg_offset"] + 1 + i} for i in range(count)]
    return (
        [row] * count
        if table_name in ("hub_bronze", "file_bronze", "turbine_outbox")
        else []
    )


def _edge_case_rows() -> dict[str, list[dict]]:
    return {
        "hub_messages": _messages(),
        "hub_bronze": _message_rows(),
        "consumer_offsets": [
            _make_commit(90, 0, 3, at_minute(1)),
            _make_commit(90, 1, 20, None),
            _make_commit(91, 0, 5, at_minute(1)),
            _make_commit(93, 0, 5, None),
        ],
        "landing_files": _files(),
        "file_bronze": _file_rows(),
        "file_bronze_numbered": _numbered_rows(),
        "turbine_outbox": [
            *EDGE_CASE_RECORDS,
            *EDGE_CASE_RECORDS,
            make_record(status=' "\t Süd\\'),
        ],
        "batch_progress": [
            *[_make_report(900, 0, 5, 0)] * 2,
            _make_report(901, 1, 0, 10),
            _make_report(902, 1, 5, None),
            _make_report(903, 2, 5, 10),
            _make_report(903, 3, 5, 10),
        ],
    }


def _messages() -> list[dict]:
    payloads = [
        None,
        b"",
        b"\xff\xfe{}",
        b'{"status":"\xc3"}',
        *map(str.encode, EDGE_CASE_TEXTS),
    ]
    messages = [(90, offset, payload) for offset, payload in enumerate(payloads)]
    messages += [
        (91, BIG_OFFSET + delta, make_json_line(delta).encode())
        for delta in (-1, 0, 1, 64)
    ]
    return [
        {
            "msg_partition": partition,
            "msg_offset": offset,
            "msg_key": b"" if offset % 2 else None,
            "msg_value": payload,
            "topic": "telemetry",
            "enqueued_ts": at_minute(60 + index // 3),
            "timestamp_type": 1,
        }
        for index, (partition, offset, payload) in enumerate(messages)
    ]


def _message_rows() -> list[dict]:
    partition_offsets = [(90, 0)] * 4 + [
        (90, 14),
        (90, 14),
        (91, 4),
        (91, BIG_OFFSET),
        (91, BIG_OFFSET + 65),
    ]
    partition_offsets += [
        (92, offset)
        for offset in range(len(EDGE_CASE_RECORDS) - len(partition_offsets))
    ]
    timestamps = {"_eh_enqueued_ts": at_minute(60), "_ingest_ts": at_minute(59)}
    return [
        {**record, "_eh_partition": partition, "_eh_offset": offset, **timestamps}
        for record, (partition, offset) in zip(
            EDGE_CASE_RECORDS, partition_offsets, strict=True
        )
    ]


def _files() -> list[dict]:
    gearbox = {
        "oil_temp_c": "hot",
        "vibration_mm_s": 1.5,
        "Oil_Temp_C": 40,
        "noise": None,
    }
    file_contents = {
        "odd [1] {a,b} 100%+.json": "\r\n \t\r\n".join(EDGE_CASE_TEXTS),
        "empty.json": "",
        "_SUCCESS": make_json_line(30),
        ".hidden.json.crc": make_json_line(31),
        "2026-03-03T10:00.json": make_json_line(32),
        "plain text.gz": make_json_line(33),
        "blank.json": " \n\t\n",
        "spread.json": json.dumps(make_record(), indent=2),
        "twice.json": f"{make_json_line()}\n{make_json_line()}\n{make_json_line(1)}\n",
        "twice (Süd).json": f"{make_json_line(1)}\r\n{make_json_line()}\r\n{make_json_line()}",
        "nested.json": make_json_line(
            gearbox=gearbox, error_code=2.7, alarms=[1, "E7"], grid_connected=1
        ),
    }
    return [
        {
            "file_name": name,
            "wave": 9,
            "modified_ts": at_minute(-100_000),
            "file_text": text,
        }
        for name, text in file_contents.items()
    ]


def _file_rows() -> list[dict]:
    def make_row(
        record: dict, rescued_data: str | None, minute: int, path: str
    ) -> dict:
        return {
            **record,
            "_rescued_data": rescued_data,
            "_ingest_ts": at_minute(minute),
            "_source_file": path,
        }

    return [
        *[make_row(record, None, 0, "no folder.json") for record in EDGE_CASE_RECORDS],
        *[
            make_row(EDGE_CASE_RECORDS[0], rescued, 0, "/old/rescued.json")
            for rescued in EDGE_CASE_RESCUED_DATA * 2
        ],
        make_row(make_record(), None, 0, "/old/twice.json"),
        *[make_row(make_record(), None, 1, "/moved/twice.json")] * 3,
        *[make_row(make_record(), None, 2, "/moved again/twice.json")] * 3,
        make_row(make_record(device_id="WT-0002"), None, 3, "/other day/twice.json"),
    ]


def _numbered_rows() -> list[dict]:
    record_keys = [
        *[
            ("/landing/fleet/odd [1] {a,b} 100%+.json", record_no)
            for record_no in (2, 2, 5, 99)
        ],
        ("/landing/fleet/empty.json", 1),
        ("/landing/fleet/twice.json", 2),
        ("/elsewhere/nested.json", 2),
    ]
    return [
        {
            **make_record(),
            "_ingest_ts": at_minute(0),
            "_source_file": path,
            "_record_no": record_no,
        }
        for path, record_no in record_keys
    ]


def _make_commit(
    partition: int, batch_id: int, next_offset: int, committed_ts: object
) -> dict:
    return {
        "msg_partition": partition,
        "stream_id": 90,
        "batch_id": batch_id,
        "next_offset": next_offset,
        "committed_ts": committed_ts,
    }


def _make_report(
    run_id: int, batch_id: int, input_rows: int, trigger_ms: int | None
) -> dict:
    return {
        "run_id": run_id,
        "stream_id": 90,
        "source_kind": "files",
        "batch_id": batch_id,
        "batch_ts": at_minute(batch_id),
        "input_rows": input_rows,
        "trigger_ms": trigger_ms,
    }
