"""End-to-end runs of the file and message pipelines, as acceptance checks for a new deployment."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from gustlake.operators.audits import count_total_and_non_null
from gustlake.sources.landing import list_files
from gustlake.storage.namespace import Namespace
from gustlake.streaming.file_ingest import FileIngest
from gustlake.streaming.message_ingest import ingest_messages
from gustlake.streaming.publish import publish_stream
from gustlake.streaming.reload import ReloadReport, reload_messages
from gustlake.streaming.runs import BatchReport
from gustlake.telemetry import BLADE_PITCH, RESCUED_DATA

# The table of readings to publish, and the table used in place of the broker topic.
OUTBOX_TABLE = "outbox"
TOPIC_TABLE = "topic"


class RunbookCounts(NamedTuple):
    """Counts after each stage. In a healthy deployment the last three are equal."""

    initial_files: int
    initial_rows: int
    initial_rescued: int
    rows_with_pitch: int
    replay_rows: int
    rows_before_rerun: int
    rows_after_rerun: int


def run_file_pipeline(
    namespace: Namespace, uploads: Iterable[object] = ()
) -> RunbookCounts:
    """Ingest the initial and subsequent uploads, replay them all, then rerun with no new files.

    Each iteration of `uploads` adds files to the landing folder. If it is empty, the existing files
    are ingested.
    """
    ingest = FileIngest(namespace)
    uploads = iter(uploads)
    next(uploads, None)
    initial_files = list_files(namespace.landing).count()
    ingest.run_until_loaded()
    initial_rows, initial_rescued = count_total_and_non_null(
        ingest.table.read(), RESCUED_DATA
    )

    for _upload in uploads:
        ingest.run_until_loaded()
    with ingest.replay() as replay_table:
        replay_rows = replay_table.read().count()

    rows_before_rerun, rows_with_pitch = count_total_and_non_null(
        ingest.table.read(), BLADE_PITCH
    )
    ingest.run()
    return RunbookCounts(
        initial_files=initial_files,
        initial_rows=initial_rows,
        initial_rescued=initial_rescued,
        rows_with_pitch=rows_with_pitch,
        replay_rows=replay_rows,
        rows_before_rerun=rows_before_rerun,
        rows_after_rerun=ingest.table.read().count(),
    )


def run_message_pipeline(
    namespace: Namespace,
    arrivals: Iterable[object] = (None,),
    on_load: Callable[[list[BatchReport]], None] = lambda reports: None,
    after_step: Callable[[str], None] = lambda step: None,
) -> ReloadReport:
    """Publish and ingest the outbox's unsent rows, then run a reload that should find none missing.

    Each iteration of `arrivals` may add rows to the outbox and is followed by one publish and ingest
    cycle. `on_load` receives each cycle's ingest reports. `after_step` is passed to `reload_messages`.
    """
    outbox = namespace.table(OUTBOX_TABLE)
    topic = namespace.table(TOPIC_TABLE)
    for _arrival in arrivals:
        checkpoint = namespace.checkpoint(TOPIC_TABLE)
        publish_stream(outbox.stream(checkpoint), topic, checkpoint)
        on_load(ingest_messages(namespace, topic.stream()))
    return reload_messages(namespace, topic.stream(), after_step=after_step)
