"""End-to-end CLI tests against a small deployment with synthetic data."""

from __future__ import annotations

import pytest

from gustlake import cli
from gustlake.reports import Reports
from gustlake.sources.stored_log import StoredLog
from gustlake.storage.namespace import Namespace
from tests.comparing import assert_rows
from tests.samples import (
    at_minute,
    make_envelope,
    make_healthy_envelopes,
    write_landing_files,
    make_json_line,
    send,
)


class Deployment:
    def __init__(self, spark, root):
        self.options = [
            "--catalog",
            "spark_catalog",
            "--schema",
            root.name,
            "--root",
            str(root),
        ]
        self.namespace = Namespace(spark, "spark_catalog", root.name, str(root))
        self.log = StoredLog(self.namespace.folder / "log")

    def run(self, *args):
        cli.main([*self.options, *args], self.namespace.spark)

    def run_on_log(self, *args):
        self.run(*args, "--log-folder", self.log.folder.path)

    def table(self, name):
        return self.namespace.spark.table(self.namespace.qualified(name))


@pytest.fixture
def empty(spark, tmp_path_factory) -> Deployment:
    return Deployment(spark, tmp_path_factory.mktemp("deployment"))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Deployment:
    deployment = Deployment(spark, tmp_path_factory.mktemp("loaded"))
    write_landing_files(
        deployment.namespace,
        {
            "a.json": f"{make_json_line(0)}\n{make_json_line(9, rotor_rpm='7,5')}\ncut {{"
        },
    )
    send(
        deployment.namespace,
        [
            *make_healthy_envelopes([0, 1]),
            make_envelope(3, make_json_line(3, status="?", pitch=2)),
        ],
    )
    deployment.run("load-files")
    deployment.run_on_log("load-log")
    deployment.run_on_log("monitor", "sender_counters")
    return deployment


def test_catalog_and_schema_are_required(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--root", "anywhere", "load-files"])
    assert "--catalog, --schema" in capsys.readouterr().err


def test_broker_password_is_required(empty, monkeypatch):
    monkeypatch.delenv(cli.PASSWORD_VARIABLE, raising=False)
    with pytest.raises(ValueError, match="password"):
        empty.run(
            "load-log",
            "--servers",
            "broker.invalid:9093",
            "--topic",
            "t",
            "--user",
            "u",
        )


def test_batch_progress_matches_stored_row_counts(loaded):
    loaded.run("report", "batch_rows")
    audit_df = loaded.table("report_batch_rows").select(
        "source_kind", "stored_rows", "verdict"
    )
    assert_rows(audit_df, [("files", 3, "match"), ("messages", 3, "match")])


def test_all_reports_run_on_loaded_tables(loaded):
    reports = Reports(loaded.namespace, lambda: loaded.log, cutoff=at_minute(1))
    empty_reports = {
        name for name in Reports.purposes() if not getattr(reports, name)().head()
    }
    assert empty_reports == {
        "copied_files",
        "content_differences",
        "fault_episodes",
        "temperature_spikes",
    }


def test_track_paths_counts_file_and_message_arrivals(loaded):
    loaded.run_on_log("track-paths")
    arrivals_df = loaded.table("arrival_paths").select(
        "event_ts", "file_copies", "message_copies"
    )
    assert_rows(
        arrivals_df,
        [
            (at_minute(0), 1, 1),
            (at_minute(1), 0, 1),
            (at_minute(3), 0, 1),
            (at_minute(9), 1, 0),
        ],
    )


def test_skip_loaded_ignores_reloaded_files(empty, caplog):
    write_landing_files(empty.namespace, {"a.json": make_json_line()})
    empty.run("check-files")
    assert "replay_rows=1, rows_before_rerun=1, rows_after_rerun=1" in caplog.text

    write_landing_files(empty.namespace, {"b.json": make_json_line()})
    empty.run("reload-files")
    empty.run("load-files", "--skip-loaded")
    assert empty.table("file_bronze").count() == 2


def test_log_load_modes_do_not_duplicate_messages(empty):
    send(
        empty.namespace,
        [make_envelope(0, "made-up garbage"), *make_healthy_envelopes([1])],
    )
    empty.run_on_log("load-log", "--dead-letters")
    assert empty.table("message_bronze_dead_letters").count() == 1

    send(empty.namespace, make_healthy_envelopes([2]))
    empty.run_on_log("reload-log", "--consumed-only")
    assert empty.table("message_bronze").count() == 2
    empty.run_on_log("load-log", "--merge-as", "second")
    empty.run_on_log("load-log", "--skip-loaded")
    assert_rows(empty.table("message_bronze").select("_eh_offset"), [(0,), (1,), (2,)])


def test_refine_repairs_validates_and_merges_sources(loaded):
    loaded.run("refine")
    assert_rows(
        loaded.table("telemetry").select(
            "event_ts", "rotor_rpm", "source_kind", "copy_count"
        ),
        [
            (at_minute(0), 12.0, "messages", 2),
            (at_minute(1), 12.0, "messages", 1),
            (at_minute(9), 7.5, "files", 1),
        ],
    )
    assert loaded.table("file_quarantine").count() == 1
    assert loaded.table("message_quarantine").count() == 1


def test_loading_resumes_after_restore_compaction_and_column_backfill(loaded, empty):
    send(
        empty.namespace,
        [make_envelope(offset, make_json_line(pitch=offset)) for offset in (1, 2)],
    )
    empty.run_on_log("archive-log")
    empty.run("reload-log", "--from-archive")
    source_table = loaded.namespace.qualified("message_bronze")
    empty.run(
        "merge", source_table, "message_bronze", "--on", "_eh_partition", "_eh_offset"
    )
    empty.run("compact", "message_bronze")
    empty.run_on_log("backfill", "pitch double")
    empty.run_on_log("load-log", "--more-fields", "pitch double")
    assert empty.table("message_bronze").count() == 6

    empty.run("deduplicate", "message_bronze")
    bronze_df = empty.table("message_bronze").select("_eh_offset", "pitch")
    assert_rows(bronze_df, [(0, None), (1, 1.0), (2, 2.0), (3, None)])
