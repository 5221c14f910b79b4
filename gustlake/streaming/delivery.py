"""Monitor turbine message delivery for duplicates, late readings, reporting gaps and heavy hitters.

Lateness and gap detection depend on arrival order. One partition may lag behind another, but each
turbine's messages must arrive in enqueue-time order; a batch that violates this is rejected. Jobs
with both an output table and a state table write the state table last, so a retried batch either
sees unchanged state or is already fully committed.
"""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustlake.functions.times import HOUR, to_micros, micros_between, utc_day
from gustlake.operators.copies import ARRIVAL_ORDER, READING_KEY, get_first_per_key
from gustlake.operators.payloads import parse_readings, parse_messages
from gustlake.operators.skew import skew_safe_join
from gustlake.operators.timeline import aggregate_intervals, with_preceding_max
from gustlake.session import create_report_df
from gustlake.storage.intermediate import cached
from gustlake.storage.keyed_tables import KeyedTable
from gustlake.storage.namespace import Namespace
from gustlake.storage.tables import DayPartitioning, Table
from gustlake.streaming.runs import AfterWrite, update_derived_table
from gustlake.telemetry import (
    ENQUEUED_TS,
    ENVELOPE_COLUMNS,
    MAX_CLOCK_SKEW,
    MEASURES,
    MESSAGE_KEY,
    has_plausible_timestamp,
    record_schema,
)

LATENESS_THRESHOLD = HOUR
SILENCE_THRESHOLD = HOUR

# With this many counters, a sender is undercounted by at most 0.5% of all messages.
MAX_SENDER_COUNTERS = 400

HEAVY_HITTER_SHARE = 0.05

_DELIVERY_KEY = ("device_id", ENQUEUED_TS)
_SENDER_SUMMARY_DDL = "summary int, counters map<string,bigint>, total_messages bigint"


class OutOfOrderError(RuntimeError):
    """A batch contains a message enqueued before one already processed for the same turbine."""


def drop_resends(
    namespace: Namespace, envelopes: DataFrame, after_write: AfterWrite | None = None
) -> KeyedTable:
    """Deduplicate by turbine and event time, keeping the first message, with no lateness limit.

    If a lagging partition delivers the original after its duplicate, the original replaces it.
    """
    value_columns = (*MEASURES, "status")
    readings_df = parse_readings(envelopes, *value_columns).select(
        *READING_KEY, *value_columns, *ENVELOPE_COLUMNS
    )
    table = namespace.keyed_table(
        "distinct_readings", READING_KEY, DayPartitioning("day", "event_ts")
    )
    table.create(readings_df.schema)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        deduped_df = get_first_per_key(
            batch_df, READING_KEY, [*ARRIVAL_ORDER, *value_columns]
        ).select(*readings_df.columns)
        if table.is_new():
            table.upsert(deduped_df, load_id)
            return
        with cached(deduped_df):
            arrival_order = F.struct(*ARRIVAL_ORDER)
            existing_df = table.lookup(deduped_df, READING_KEY, utc_day("event_ts"))
            existing_df = existing_df.select(
                *READING_KEY, arrival_order.alias("stored")
            )
            joined_df = deduped_df.join(existing_df, list(READING_KEY), "left")
            updates_df = joined_df.filter(
                F.isnull("stored") | (arrival_order < F.col("stored"))
            )
            table.upsert(updates_df.drop("stored"), load_id)

    update_derived_table(
        table,
        readings_df,
        namespace.checkpoint("distinct_readings"),
        write_batch,
        after_write,
    )
    return table


def late_readings(
    namespace: Namespace, envelopes: DataFrame, after_write: AfterWrite | None = None
) -> Table:
    """Record readings more than an hour behind their turbine's event-time high watermark.

    The state holds each turbine's last enqueue time and its high watermark both as of and before
    that time, so messages with the same enqueue time can safely span batches.
    """
    readings_df = (
        parse_readings(envelopes)
        .filter(has_plausible_timestamp())
        .select(*READING_KEY, *ENVELOPE_COLUMNS)
    )
    state_table = namespace.keyed_table("last_delivery", ["device_id"])
    state_table.create(_aggregate_deliveries(readings_df).schema)
    table = namespace.table("late_readings").create(
        _filter_late_readings(
            readings_df.withColumn("newest_seen_ts", F.col("event_ts"))
        ).schema
    )

    # Event time leads enqueue time by at most MAX_CLOCK_SKEW, so only delayed readings can be late.
    is_delayed = micros_between("event_ts", ENQUEUED_TS) > to_micros(
        LATENESS_THRESHOLD - MAX_CLOCK_SKEW
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        if state_table.has_load(load_id):
            return
        with cached(batch_df):
            _require_order(batch_df, ENQUEUED_TS, state_table)
            with cached(
                _with_high_watermark(
                    _aggregate_deliveries(batch_df, state_table.read())
                )
            ) as deliveries_df:
                max_lateness_us = micros_between("oldest_ts", "newest_seen_ts")
                candidates_df = deliveries_df.filter(
                    max_lateness_us > to_micros(LATENESS_THRESHOLD)
                )
                joined_df = skew_safe_join(
                    batch_df.filter(is_delayed), candidates_df, _DELIVERY_KEY
                )
                table.append_once(_filter_late_readings(joined_df), load_id)
                latest_delivery = F.max_by(
                    F.struct(*deliveries_df.columns), ENQUEUED_TS
                ).alias("last")
                latest_df = deliveries_df.groupBy("device_id").agg(latest_delivery)
                state_table.upsert(latest_df.select("last.*"), load_id)

    update_derived_table(
        table,
        readings_df,
        namespace.checkpoint("late_readings"),
        write_batch,
        after_write,
    )
    return table


def silence_alerts(
    namespace: Namespace, envelopes: DataFrame, after_write: AfterWrite | None = None
) -> KeyedTable:
    """Record each turbine's reporting gaps of more than an hour, and when reporting resumed.

    An open gap is measured up to the latest enqueue time in the log. Its alert is updated on every
    batch, or deleted if messages from a lagging partition fill the gap. Messages without a device
    ID also advance the latest enqueue time.
    """
    messages_df = parse_messages(envelopes, record_schema("device_id"))
    intervals_df = aggregate_intervals(messages_df, ENQUEUED_TS, SILENCE_THRESHOLD)
    state_table = namespace.keyed_table("last_heard", ["device_id"]).create(
        intervals_df.schema
    )
    table = namespace.keyed_table(
        "silence_alerts", ["device_id", "last_heard_ts"]
    ).create(
        StructType.fromDDL(
            "device_id string, last_heard_ts timestamp, heard_again_ts timestamp, silent_us bigint"
        )
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        if state_table.has_load(load_id):
            return
        with cached(
            aggregate_intervals(batch_df, ENQUEUED_TS, SILENCE_THRESHOLD), eager=True
        ) as new_intervals_df:
            _require_order(new_intervals_df, "start_ts", state_table)
            intervals_df = new_intervals_df.unionByName(state_table.read())
            alerts_df = _find_reporting_gaps(intervals_df, SILENCE_THRESHOLD)
            open_alerts_df = table.read().filter(F.isnull("heard_again_ts"))
            table.upsert(
                alerts_df,
                load_id,
                deleted=open_alerts_df.join(alerts_df, table.keys, "left_anti"),
            )
            last_seen_exprs = [
                F.max("end_ts").alias(name) for name in ("start_ts", "end_ts")
            ]
            state_table.upsert(
                intervals_df.groupBy("device_id").agg(*last_seen_exprs), load_id
            )

    update_derived_table(
        table,
        messages_df,
        namespace.checkpoint("silence_alerts"),
        write_batch,
        after_write,
    )
    return table


def count_senders(
    namespace: Namespace, envelopes: DataFrame, after_write: AfterWrite | None = None
) -> KeyedTable:
    """Maintain a fixed-size Misra-Gries summary of message counts per sender.

    Spark's one-pass sketch finds each batch's frequent senders. Only those are counted and merged
    into the stored counters. Each step undercounts by at most one in `MAX_SENDER_COUNTERS` messages.
    """
    senders_df = (
        parse_messages(envelopes, record_schema("device_id"))
        .select("device_id")
        .dropna()
    )
    table = sender_counters(namespace).create(StructType.fromDDL(_SENDER_SUMMARY_DDL))

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df, eager=True):
            # The sketch holds at most MAX_SENDER_COUNTERS senders.
            sketch_df = batch_df.freqItems(["device_id"], 1 / MAX_SENDER_COUNTERS)
            frequent_senders_df = sketch_df.select(
                F.explode(sketch_df[0]).alias("sender")
            )
            joined_df = batch_df.join(
                F.broadcast(frequent_senders_df), F.expr("device_id = sender"), "left"
            )
            counts = Counter(dict(joined_df.groupBy("sender").count().collect()))
        total_messages = counts.total()
        del counts[None]
        if stored_summary := table.read().first():
            counts.update(stored_summary.counters)
            total_messages += stored_summary.total_messages
        summary = (0, _prune_counters(counts, MAX_SENDER_COUNTERS), total_messages)
        table.upsert(
            create_report_df(namespace.spark, [summary], _SENDER_SUMMARY_DDL), load_id
        )

    update_derived_table(
        table,
        senders_df,
        namespace.checkpoint("sender_counters"),
        write_batch,
        after_write,
    )
    return table


def sender_counters(namespace: Namespace) -> KeyedTable:
    """Return the single-row table that stores the `count_senders` summary."""
    return namespace.keyed_table("sender_counters", ["summary"])


def find_heavy_hitters(
    counters_table: KeyedTable, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return turbines that sent roughly `min_share` or more of all messages (no false negatives)."""
    min_count = F.col("total_messages") * (min_share - 2 / MAX_SENDER_COUNTERS)
    return (
        counters_table.read()
        .selectExpr(
            "explode(counters) AS (device_id, approx_messages)", "total_messages"
        )
        .filter(F.col("approx_messages") >= min_count)
    )


def _require_order(
    batch_df: DataFrame, ts_column: str, state_table: KeyedTable
) -> None:
    """Raise `OutOfOrderError` if a turbine's `ts_column` precedes its value in the state table."""
    if state_table.is_new():
        return
    earliest_df = batch_df.groupBy("device_id").agg(F.min(ts_column).alias("earliest"))
    out_of_order_df = earliest_df.join(state_table.read(), "device_id").filter(
        F.col("earliest") < F.col(ts_column)
    )
    if violation := out_of_order_df.select("device_id").first():
        raise OutOfOrderError(
            f"Messages of {violation.device_id!r} came out of order: derive the table anew, in batches "
            "that take all that is new or from a stored log"
        )


def _aggregate_deliveries(
    readings_df: DataFrame, state_df: DataFrame | None = None
) -> DataFrame:
    """Compute the min and max event time per turbine and enqueue time, merging any prior state."""
    deliveries_df = readings_df.selectExpr(
        *_DELIVERY_KEY,
        "event_ts AS oldest_ts",
        "event_ts AS newest_ts",
        "timestamp(NULL) AS newest_seen_ts",
    )
    if state_df is not None:
        deliveries_df = deliveries_df.unionByName(state_df)
    return deliveries_df.groupBy(*_DELIVERY_KEY).agg(
        F.min("oldest_ts").alias("oldest_ts"),
        F.max("newest_ts").alias("newest_ts"),
        F.max("newest_seen_ts").alias("newest_seen_ts"),
    )


def _with_high_watermark(deliveries_df: DataFrame) -> DataFrame:
    """Advance `newest_seen_ts` to the latest event time in the turbine's earlier deliveries."""
    max_event_ts = F.greatest("newest_ts", "newest_seen_ts")
    return (
        with_preceding_max(deliveries_df, "newest_before", max_event_ts, ENQUEUED_TS)
        .withColumn("newest_seen_ts", F.greatest("newest_seen_ts", "newest_before"))
        .drop("newest_before")
    )


def _filter_late_readings(readings_df: DataFrame) -> DataFrame:
    lateness_us = micros_between("event_ts", "newest_seen_ts").alias("behind_us")
    lateness_df = readings_df.select(
        *MESSAGE_KEY, *READING_KEY, "newest_seen_ts", lateness_us
    )
    return lateness_df.filter(F.col("behind_us") > to_micros(LATENESS_THRESHOLD))


def _find_reporting_gaps(intervals_df: DataFrame, threshold: timedelta) -> DataFrame:
    """Find gaps over `threshold` between a turbine's intervals, or from its last to the log's end."""
    device_window = Window.partitionBy("device_id").orderBy("start_ts", "end_ts")
    gap_end_ts = F.coalesce(
        "heard_again_ts", intervals_df.agg(F.max("end_ts")).scalar()
    )
    return (
        intervals_df.filter(F.isnotnull("device_id"))
        .select(
            "device_id",
            F.col("end_ts").alias("last_heard_ts"),
            F.lead("start_ts").over(device_window).alias("heard_again_ts"),
        )
        .withColumn("silent_us", micros_between("last_heard_ts", gap_end_ts))
        .filter(F.col("silent_us") > to_micros(threshold))
    )


def _prune_counters(counts: Counter[str], max_counters: int) -> dict[str, int]:
    """Keep at most `max_counters` counters, decrementing each by the largest evicted count."""
    top_counts = counts.most_common(max_counters + 1)
    decrement = top_counts[max_counters][1] if len(top_counts) > max_counters else 0
    return {
        sender: count - decrement for sender, count in top_counts if count > decrement
    }
