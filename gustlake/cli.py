"""Load, repair, watch and audit wind-turbine telemetry.

Every command works off what is new and then stops, so it can be scheduled, and repeated after a
failure.
"""

from __future__ import annotations

import argparse
import hashlib
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gustlake import upkeep
from gustlake.functions.times import DAY
from gustlake.operators.merge import merge_missing, reconcile
from gustlake.operators.positions import stored_positions
from gustlake.reports import Reports
from gustlake.session import build_session
from gustlake.sources.broker import BrokerTopic
from gustlake.sources.landing import RECORDS_PER_FILE, export_json
from gustlake.sources.stored_log import MessageLog, StoredLog
from gustlake.storage.intermediate import discard_materialized
from gustlake.storage.locations import UNLIMITED_FILE_AGE, Location
from gustlake.storage.namespace import Namespace
from gustlake.streaming import dead_letters, delivery, monitors
from gustlake.streaming.archive import LogArchive
from gustlake.streaming.file_ingest import (
    DEFAULT_HINTS,
    FILE_TABLE,
    FILES_PER_BATCH,
    FileIngest,
)
from gustlake.streaming.message_ingest import (
    MESSAGE_TABLE,
    ingest_messages,
    ingest_to_object_store,
    ingest_with_dead_letters,
    merge_messages,
)
from gustlake.streaming.publish import publish_stream
from gustlake.streaming.reload import reload_messages
from gustlake.streaming.run_log import recorded_run
from gustlake.streaming.runbook import run_file_pipeline, run_message_pipeline
from gustlake.telemetry import RECORD_SCHEMA

log = logging.getLogger(__name__)

# The broker's password comes from the environment, where a process list does not show it.
PASSWORD_VARIABLE = "GUSTLAKE_BROKER_PASSWORD"

Options = argparse.Namespace

MONITORS = {
    "latest_state": monitors.latest_state,
    "hourly_stats": monitors.hourly_stats,
    "fault_rates": monitors.fault_rates,
    "reporting_sessions": monitors.reporting_sessions,
    "warned_faults": monitors.warned_faults,
    "distinct_readings": delivery.drop_resends,
    "late_readings": delivery.late_readings,
    "silence_alerts": delivery.silence_alerts,
    "sender_counters": delivery.count_senders,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gustlake").setLevel(logging.INFO)
    spark = spark or build_session()
    namespace = Namespace(
        spark, options.catalog, options.schema, options.root, options.landing
    )
    try:
        options.command(namespace, options)
    finally:
        discard_materialized()


def load_files(namespace: Namespace, options: Options) -> None:
    """Append newly landed JSON files to the file table, exactly once."""
    ingest = replace(
        _build_file_ingest(namespace, options), skip_loaded=options.skip_loaded
    )
    run = ingest.run if options.fail_on_new_columns else ingest.run_until_loaded
    with recorded_run(namespace, "files", ingest.table) as on_report:
        run(on_report=on_report)


def replay_files(namespace: Namespace, options: Options) -> None:
    """Reread every landed file under the stored schema into a table of its own."""
    ingest = _build_file_ingest(namespace, options)
    with ingest.replay() as replay:
        namespace.table(f"{ingest.name}_replayed").replace(replay.read())


def reload_files(namespace: Namespace, options: Options) -> None:
    """Insert the landed files that have no row in the file table."""
    inserted = (
        _build_file_ingest(namespace, options).reload().filter("rows_inserted > 0")
    )
    log.info("Inserted %d files", inserted.count())


def top_up_files(namespace: Namespace, options: Options) -> None:
    """Insert the records that partly loaded files lack, in a table that numbers its records."""
    ingest = FileIngest(namespace, options.table)
    log.info(
        "Inserted %d rows",
        ingest.table.count_load(ingest.top_up(options.stored_folder)),
    )


def check_files(namespace: Namespace, _options: Options) -> None:
    """Take the file path through load, replay and idle rerun, and count each stage."""
    log.info("%s", run_file_pipeline(namespace))


def load_log(namespace: Namespace, options: Options) -> None:
    """Append the new messages of the log to the message table, exactly once."""
    envelopes = _build_message_log(namespace, options).stream()
    schema = _build_payload_schema(options)
    if options.object_store:
        ingest_to_object_store(namespace.object_table(MESSAGE_TABLE), envelopes, schema)
        return
    table = namespace.table(MESSAGE_TABLE)
    with recorded_run(namespace, "messages", table) as on_report:
        common = {"schema": schema, "on_report": on_report}
        if options.merge_as:
            merge_messages(namespace, envelopes, options.merge_as, **common)
        elif options.dead_letters:
            ingest_with_dead_letters(namespace, envelopes, **common)
        else:
            positions = stored_positions(table.read()) if options.skip_loaded else None
            ingest_messages(namespace, envelopes, positions=positions, **common)


def replay_dead_letters(namespace: Namespace, _options: Options) -> None:
    """Load the dead letters whose only fault is a measure written as text."""
    load = dead_letters.replay_dead_letters(namespace)
    log.info("Inserted %d rows", namespace.table(MESSAGE_TABLE).count_load(load))


def check_log(namespace: Namespace, _options: Options) -> None:
    """Take the table outbox through publishing, load and reload, with a table as the topic."""
    run_message_pipeline(namespace)


def reload_log(namespace: Namespace, options: Options) -> None:
    """Replay the log into staging and insert the messages that the table lacks."""
    table = namespace.table(MESSAGE_TABLE)
    positions = stored_positions(table.read()) if options.consumed_only else None
    envelopes = _build_message_log(namespace, options).stream()
    reload_messages(
        namespace, envelopes, schema=_build_payload_schema(options), positions=positions
    )


def archive_log(namespace: Namespace, options: Options) -> None:
    """Keep the new messages of the log as JSON files, for after they have expired."""
    LogArchive(namespace).add(_build_message_log(namespace, options).stream())


def retire(namespace: Namespace, options: Options) -> None:
    """Move old messages that have left the log to the table message_bronze_history."""
    main = namespace.table(MESSAGE_TABLE)
    history = namespace.table(f"{MESSAGE_TABLE}_history")
    upkeep.archive_expired_messages(
        main, history, _build_message_log(namespace, options).read(), options.before
    )


def backfill(namespace: Namespace, options: Options) -> None:
    """Add fields that the message load has dropped, and fill them from the log."""
    envelopes = _build_message_log(namespace, options).read()
    fields = StructType.fromDDL(options.fields)
    upkeep.backfill_fields(namespace.table(MESSAGE_TABLE), envelopes, fields)


def monitor(namespace: Namespace, options: Options) -> None:
    """Bring the table of that name up to date with the log."""
    MONITORS[options.name](namespace, _build_message_log(namespace, options).stream())


def track_paths(namespace: Namespace, options: Options) -> None:
    """Bring the table arrival_paths up to date with the log and the landing folder."""
    monitors.arrival_paths(namespace, _build_message_log(namespace, options).stream())


def merge(namespace: Namespace, options: Options) -> None:
    """Insert the rows of a source table whose key a table of this schema lacks."""
    source = _read_source(namespace, options)
    target = namespace.table(options.target)
    if options.preview:
        log.info("%s", reconcile(source, target.read(), options.on).first())
    else:
        load = merge_missing(target, source, options.on)
        log.info("Inserted %d rows", target.count_load(load))


def publish(namespace: Namespace, options: Options) -> None:
    """Send each new row of a source table to the broker as one JSON message."""
    topic = _build_broker_topic(namespace, options)
    route = hashlib.sha256(repr((options.source, topic.topic)).encode()).hexdigest()
    checkpoint = namespace.checkpoint(f"publish_{route[:16]}")
    publish_stream(
        _read_source_stream(namespace, options, checkpoint), topic, checkpoint
    )


def export(namespace: Namespace, options: Options) -> None:
    """Write a source table as JSON files that a file load reads back unchanged."""
    folder = Location(namespace.spark, options.folder)
    export_json(_read_source(namespace, options), folder, options.records_per_file)


def compact(namespace: Namespace, options: Options) -> None:
    """Rewrite a table into large files; a bronze table by day."""
    layouts = {MESSAGE_TABLE: upkeep.BY_ENQUEUE_DAY, FILE_TABLE: upkeep.BY_LOAD_DAY}
    table = upkeep.compact(namespace.table(options.table), layouts.get(options.table))
    log.info("No new reader uses these folders any more: %s", table.retired_folders())


def deduplicate(namespace: Namespace, options: Options) -> None:
    """Remove from a bronze table the messages or files that it holds twice."""
    table = namespace.table(options.table)
    if options.table == MESSAGE_TABLE:
        log.info("Removed %d copies", upkeep.deduplicate(table.read(), table))
    else:
        upkeep.deduplicate_files(table)


def refine(namespace: Namespace, _options: Options) -> None:
    """Repair and validate both bronze tables, and combine them into the table telemetry."""
    table = namespace.table
    upkeep.repair(table(FILE_TABLE).read(), table("file_repaired"))
    for source, path in (("file_repaired", "file"), (MESSAGE_TABLE, "message")):
        accepted = table(f"{path}_accepted")
        quarantine = table(f"{path}_quarantine")
        upkeep.validate_bronze(table(source).read(), accepted, quarantine)
    messages = table("message_accepted").read()
    files = table("file_accepted").read()
    upkeep.unify_bronze_tables(
        messages, files, table("telemetry"), table("telemetry_set_aside")
    )


def report(namespace: Namespace, options: Options) -> None:
    """Write an audit or a fleet figure to the table report_<name>, and show its first rows."""
    reports = Reports(
        namespace, lambda: _build_message_log(namespace, options), options.cutoff
    )
    result = getattr(reports, options.name)()
    namespace.table(f"report_{options.name}").replace(result).read().show()


def _read_source(namespace: Namespace, options: Options) -> DataFrame:
    if "/" in options.source:
        return namespace.spark.read.parquet(options.source)
    if "." in options.source:
        return namespace.spark.table(options.source)
    return namespace.table(options.source).read()


def _read_source_stream(
    namespace: Namespace, options: Options, checkpoint: Location
) -> DataFrame:
    reader = namespace.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    if "/" in options.source:
        return reader.schema(_read_source(namespace, options).schema).parquet(
            options.source
        )
    if "." in options.source:
        return reader.table(options.source)
    return namespace.table(options.source).stream(checkpoint)


def _build_file_ingest(namespace: Namespace, options: Options) -> FileIngest:
    return FileIngest(
        namespace,
        hints=options.hints,
        files_per_batch=options.files_per_batch,
        whole_files=options.whole_files,
        ignore=options.ignore,
    )


def _build_payload_schema(options: Options) -> StructType:
    more = StructType.fromDDL(options.more_fields) if options.more_fields else []
    return StructType([*RECORD_SCHEMA, *more])


def _build_message_log(namespace: Namespace, options: Options) -> MessageLog:
    if options.log_folder:
        return StoredLog(Location(namespace.spark, options.log_folder))
    return (
        LogArchive(namespace)
        if options.from_archive
        else _build_broker_topic(namespace, options)
    )


def _build_broker_topic(namespace: Namespace, options: Options) -> BrokerTopic:
    return BrokerTopic(
        namespace.spark,
        options.servers,
        options.topic,
        options.user,
        os.environ.get(PASSWORD_VARIABLE, ""),
        getattr(options, "messages_per_batch", None),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gustlake", description=__doc__)
    parser.add_argument("--catalog", required=True, help="catalog of the tables")
    parser.add_argument("--schema", required=True, help="schema of the tables")
    parser.add_argument(
        "--root", required=True, help="folder for tables and checkpoints"
    )
    parser.add_argument("--landing", help="default: <root>/<catalog>/<schema>/landing")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *option_groups: Callable) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(command=run)
        for add_options in option_groups:
            add_options(added)
        return added

    command(load_files, _file_options, _file_load_modes)
    command(replay_files, _file_options)
    command(reload_files, _file_options)
    command(top_up_files, _top_up_options)
    command(check_files)
    command(load_log, _log_options, _payload_options, _log_load_modes)
    command(reload_log, _log_options, _payload_options).add_argument(
        "--consumed-only",
        action="store_true",
        help="insert nothing ahead of the consumer",
    )
    command(replay_dead_letters)
    command(check_log)
    command(archive_log, _log_options)
    command(retire, _log_options).add_argument(
        "before",
        type=datetime.fromisoformat,
        help="ISO time before which messages are old",
    )
    command(backfill, _log_options).add_argument("fields", help="DDL of the fields")
    command(monitor, _log_options, _monitor_options)
    command(track_paths, _log_options)
    command(merge, _source_table, _merge_options)
    command(publish, _source_table, _broker_options)
    command(export, _source_table, _export_options)
    command(compact).add_argument("table")
    command(deduplicate).add_argument("table", choices=(MESSAGE_TABLE, FILE_TABLE))
    command(refine)
    command(report, _log_options, _report_options)
    return parser


def _file_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--hints", default=DEFAULT_HINTS, help="DDL that overrides inferred types"
    )
    parser.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, help="0: a million"
    )
    parser.add_argument(
        "--whole-files", action="store_true", help="each file is one JSON document"
    )
    parser.add_argument(
        "--ignore", metavar="PATTERN", help="leave alone the paths that match"
    )


def _top_up_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table")
    parser.add_argument(
        "--stored-folder", help="the landing folder as the table's paths begin"
    )


def _broker_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--servers", help="host:port of the broker")
    parser.add_argument("--topic")
    parser.add_argument("--user", help=f"the password is read from {PASSWORD_VARIABLE}")


def _log_options(parser: argparse.ArgumentParser) -> None:
    _broker_options(parser)
    instead = parser.add_mutually_exclusive_group()
    instead.add_argument(
        "--log-folder", help="read Parquet envelopes instead of a broker"
    )
    instead.add_argument(
        "--from-archive", action="store_true", help="read the archive instead"
    )


def _payload_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--more-fields", help="DDL of payload fields beyond the usual seven"
    )
    parser.add_argument(
        "--messages-per-batch", type=int, help="from a broker; default: all"
    )


def _file_load_modes(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--fail-on-new-columns", action="store_true", help="and do not restart"
    )
    parser.add_argument(
        "--skip-loaded", action="store_true", help="skip files that the table has"
    )


def _log_load_modes(parser: argparse.ArgumentParser) -> None:
    modes = parser.add_mutually_exclusive_group()
    modes.add_argument(
        "--skip-loaded", action="store_true", help="start past the table's offsets"
    )
    modes.add_argument(
        "--dead-letters", action="store_true", help="set bad payloads aside"
    )
    modes.add_argument("--object-store", action="store_true", help="rename no folder")
    modes.add_argument(
        "--merge-as", metavar="CONSUMER", help="skip messages that the table has"
    )


def _source_table(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "source", help="a table of this schema, a dotted name or a Parquet path"
    )


def _merge_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("target")
    parser.add_argument("--on", nargs="+", required=True, metavar="COLUMN")
    parser.add_argument(
        "--preview", action="store_true", help="only count what it would insert"
    )


def _export_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("folder")
    parser.add_argument("--records-per-file", type=int, default=RECORDS_PER_FILE)


def _add_name_argument(
    parser: argparse.ArgumentParser, purposes: Mapping[str, str]
) -> None:
    parser.add_argument(
        "name", choices=purposes, metavar="name", help="one of those below"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    lines = [
        f"{name:22}{purpose.splitlines()[0]}" for name, purpose in purposes.items()
    ]
    parser.epilog = "\n".join(lines)


def _monitor_options(parser: argparse.ArgumentParser) -> None:
    _add_name_argument(parser, {name: job.__doc__ for name, job in MONITORS.items()})


def _report_options(parser: argparse.ArgumentParser) -> None:
    _add_name_argument(parser, Reports.purposes())
    parser.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        default=datetime.now(UTC) - DAY,
        help="models learn from before this ISO time; default: a day ago",
    )
