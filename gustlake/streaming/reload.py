"""Restore missing messages from the log without duplicating existing ones.

A fresh checkpoint rereads the whole log, so appending directly would duplicate the main table's
rows. The log is replayed into a staging table instead, and only the missing keys are inserted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gustlake.operators.offsets import StoredOffsets
from gustlake.operators.payloads import parse_messages, with_ingest_timestamp
from gustlake.operators.positions import consumed_rows
from gustlake.storage.namespace import Namespace
from gustlake.streaming.message_ingest import MESSAGE_TABLE
from gustlake.streaming.runs import append_stream
from gustlake.telemetry import MESSAGE_KEY, RECORD_SCHEMA

log = logging.getLogger(__name__)


class ReloadReport(NamedTuple):
    """Row counts for one reload. `load` is the inserted rows' load id, or None if there were none."""

    staged_rows: int
    present_rows: int
    missing_rows: int
    rows_before: int
    rows_after: int
    load: str | None


def staging_table_name(table_name: str = MESSAGE_TABLE) -> str:
    return f"{table_name}_staging"


def reload_messages(
    namespace: Namespace,
    envelopes: DataFrame,
    *,
    name: str = MESSAGE_TABLE,
    schema: StructType = RECORD_SCHEMA,
    positions: DataFrame | None = None,
    after_step: Callable[[str], None] = lambda step: None,
) -> ReloadReport:
    """Reset staging, replay the log into it, reconcile, insert missing rows and drop staging.

    An interrupted reload is always safe to rerun. It never modifies the regular consumer's
    checkpoint, so that consumer will duplicate any rows inserted ahead of its offsets. Pass its
    `positions` to insert only messages it has already consumed. `after_step` is called with
    "staged" and then "merged" as those steps complete.
    """
    staging = namespace.scratch_table(staging_table_name(name)).reset()
    messages = with_ingest_timestamp(parse_messages(envelopes, schema))
    append_stream(messages, staging.table, staging.checkpoint)
    after_step("staged")

    table = namespace.table(name).create(messages.schema)
    staged_df = staging.table.read()
    main_df = table.read()
    stored_offsets = StoredOffsets.near(main_df, staged_df, MESSAGE_KEY)
    reconciliation = stored_offsets.reconcile(staged_df).first()
    rows_before, load_id = main_df.count(), None
    if reconciliation.missing_rows:
        eligible_df = (
            staged_df if positions is None else consumed_rows(staged_df, positions)
        )
        load_id = table.append(stored_offsets.missing(eligible_df))
    report = ReloadReport(*reconciliation, rows_before, table.read().count(), load_id)
    log.info("Reloaded %s: %s", table.name, report)
    after_step("merged")

    staging.drop()
    return report
