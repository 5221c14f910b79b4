"""Per-turbine metric tables, updated incrementally from the log with no limit on late data.

No reading may be dropped, so there is no watermark and state could never be evicted. Time-based
metrics therefore keep their history in the result table itself: each batch is aggregated, merged
with the matching keys from the affected day partitions, and upserted. Only the latest reading per
turbine, which does not grow over time, is held in Spark state. No job here depends on arrival
order or batch boundaries. Each processes all available data and returns its table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustlake.functions.text import file_name
from gustlake.functions.times import to_micros, time_slot, utc_day, utc_hour
from gustlake.operators.copies import ARRIVAL_ORDER, READING_KEY
from gustlake.operators.payloads import parse_readings, readings_with_status
from gustlake.operators.rescue import parse_fields
from gustlake.operators.skew import skew_safe_join
from gustlake.operators.sliding import Earliest, Latest, Total, with_window_aggregates
from gustlake.operators.timeline import merge_intervals, aggregate_intervals
from gustlake.sources.file_queue import FileQueue
from gustlake.storage.intermediate import cached
from gustlake.storage.keyed_tables import KeyedTable, prune_day_partitions
from gustlake.storage.namespace import Namespace
from gustlake.storage.tables import DayPartitioning, Table
from gustlake.streaming.runs import AfterWrite, update_derived_table, require_checkpoint
from gustlake.telemetry import (
    ENQUEUED_TS,
    ENVELOPE_COLUMNS,
    MEASURES,
    SOURCE_FILE,
    has_plausible_timestamp,
    has_status,
    null_if_out_of_range,
    filter_readings,
    record_schema,
)

SESSION_GAP = timedelta(minutes=30)
WARNING_LOOKBACK = timedelta(minutes=30)

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
AggregateSpec = tuple[Callable[[str], Column], Column]


def latest_state(
    namespace: Namespace, envelopes: DataFrame, after_write: AfterWrite | None = None
) -> KeyedTable:
    """Upsert the latest reading for each turbine, breaking timestamp ties by latest arrival.

    Future-dated readings are ignored, since one bad timestamp would block later updates.
    """
    latest_readings = (
        parse_readings(envelopes, *MEASURES, "status")
        .filter(has_plausible_timestamp())
        .groupBy("device_id")
        .agg(
            F.max(F.struct("event_ts", *ARRIVAL_ORDER, *MEASURES, "status")).alias(
                "newest"
            )
        )
        .select("device_id", "newest.*")
        .select(*READING_KEY, *MEASURES, "status", *ENVELOPE_COLUMNS)
    )
    table = namespace.keyed_table("latest_state", ["device_id"]).create(
        latest_readings.schema
    )

    def write_batch(updates_df: DataFrame, load_id: str) -> None:
        if not table.upsert(updates_df, load_id):
            # Spark commits the state of a retried batch only if the batch is evaluated again.
            updates_df.write.format("noop").mode("append").save()

    checkpoint = namespace.checkpoint("latest_state")
    update_derived_table(
        table,
        latest_readings,
        checkpoint,
        write_batch,
        after_write,
        output_mode="update",
    )
    return table


def hourly_stats(
    namespace: Namespace, envelopes: DataFrame, after_write: AfterWrite | None = None
) -> KeyedTable:
    """Aggregate reading counts, fault counts and in-range measures per turbine and UTC hour."""
    measures = "wind_speed_mps", "power_output_kw", "nacelle_temp_c"
    readings = parse_readings(envelopes, *measures, "status")
    wind = null_if_out_of_range("wind_speed_mps")
    power = null_if_out_of_range("power_output_kw")
    agg_specs = {
        **_reading_counts(),
        "max_temp_c": (F.max, null_if_out_of_range("nacelle_temp_c")),
        "wind_sum": (F.sum, wind),
        "wind_count": _count_where(F.isnotnull(wind)),
        "power_sum": (F.sum, power),
        "power_count": _count_where(F.isnotnull(power)),
    }
    means = {
        "mean_wind_mps": F.try_divide("wind_sum", "wind_count"),
        "mean_power_kw": F.try_divide("power_sum", "power_count"),
    }
    readings = readings.withColumn("hour_start", utc_hour("event_ts"))
    return _aggregate_incrementally(
        namespace, "hourly_stats", readings, "hour_start", agg_specs, means, after_write
    )


def fault_rates(
    namespace: Namespace, envelopes: DataFrame, after_write: AfterWrite | None = None
) -> KeyedTable:
    """Compute each turbine's fault rate over one-hour windows that slide every 15 minutes.

    `is_alert` is true when a window has at least three readings and at least half are faults. Later
    readings can clear the alert.
    """
    window = F.window("event_ts", "60 minutes", "15 minutes")
    readings = parse_readings(envelopes, "status").withColumn(
        "window_start", window["start"]
    )
    derived_columns = {
        "fault_share": F.expr("fault_count / reading_count"),
        "is_alert": F.expr("reading_count >= 3 AND 2 * fault_count >= reading_count"),
    }
    return _aggregate_incrementally(
        namespace,
        "fault_rates",
        readings,
        "window_start",
        _reading_counts(),
        derived_columns,
        after_write,
    )


def arrival_paths(
    namespace: Namespace,
    envelopes: DataFrame,
    after_write: AfterWrite | None = None,
    files_per_batch: int | None = None,
) -> KeyedTable:
    """Count each reading's file and message deliveries, and record the first from each source."""
    name = "arrival_paths"
    queue = FileQueue(namespace.landing, namespace.checkpoint(name))
    require_checkpoint(
        queue.folder, namespace.keyed_table(name, READING_KEY), "derive it anew"
    )
    records = queue.refill(files_per_batch).stream()
    parsed_df = parse_fields(records, record_schema("device_id", "event_time"))
    file_readings = filter_readings(parsed_df).select(*READING_KEY, SOURCE_FILE)
    message_readings = parse_readings(envelopes).select(*READING_KEY, ENQUEUED_TS)
    agg_specs = {
        "file_copies": _count_where(F.isnotnull(SOURCE_FILE)),
        "message_copies": _count_where(F.isnotnull(ENQUEUED_TS)),
        "first_file": (F.min, file_name(SOURCE_FILE)),
        "first_enqueued_ts": (F.min, F.col(ENQUEUED_TS)),
    }
    readings = file_readings.unionByName(message_readings, allowMissingColumns=True)
    return _aggregate_incrementally(
        namespace, name, readings, "event_ts", agg_specs, {}, after_write
    )


def reporting_sessions(
    namespace: Namespace, envelopes: DataFrame, after_write: AfterWrite | None = None
) -> KeyedTable:
    """Sessionize each turbine's readings, allowing gaps of at most 30 minutes within a session.

    Each batch's intervals are merged with the stored sessions of the same turbines that ended
    recently enough to be affected. New and updated sessions are upserted, and sessions that a late
    reading merged into an earlier one are deleted.
    """
    readings = parse_readings(envelopes, "status")
    counts = [
        agg_func(column).alias(name)
        for name, (agg_func, column) in _reading_counts().items()
    ]
    schema = aggregate_intervals(readings, "event_ts", SESSION_GAP, *counts).schema
    table = namespace.keyed_table(
        "reporting_sessions", ["device_id", "start_ts"]
    ).create(schema)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(
            aggregate_intervals(batch_df, "event_ts", SESSION_GAP, *counts)
        ) as new_intervals:
            min_start_micros = (
                new_intervals.agg(F.unix_micros(F.min("start_ts"))).first()[0] or 0
            )
            end_ts_filter = f"end_ts >= timestamp_micros({min_start_micros - to_micros(SESSION_GAP)})"
            stored_sessions = table.lookup(
                new_intervals, ["device_id"], lasting=end_ts_filter
            )
            stored_sessions = stored_sessions.withColumn("old_start", F.col("start_ts"))
            sessions = merge_intervals(
                new_intervals.unionByName(stored_sessions, allowMissingColumns=True),
                SESSION_GAP,
                F.sum("reading_count").alias("reading_count"),
                F.sum("fault_count").alias("fault_count"),
                F.expr("any(old_start IS NULL) AS grew"),
                # Bounded: at most one new interval per turbine per half hour, each merging up to two sessions.
                F.collect_list("old_start").alias("old_starts"),
            )
            with cached(sessions.filter("grew")) as updated_sessions:
                superseded_keys = updated_sessions.selectExpr(
                    "device_id",
                    "explode(array_remove(old_starts, start_ts)) AS start_ts",
                )
                table.upsert(
                    updated_sessions.select(*schema.names),
                    load_id,
                    deleted=superseded_keys,
                )

    update_derived_table(
        table,
        readings,
        namespace.checkpoint("reporting_sessions"),
        write_batch,
        after_write,
    )
    return table


def warned_faults(
    namespace: Namespace, envelopes: DataFrame, after_write: AfterWrite | None = None
) -> KeyedTable:
    """Track faults with warnings in the previous 30 minutes, with the warning count and times.

    Warnings and faults are stored in a second table, and each batch recomputes only the 30-minute
    buckets it can affect. Running totals replace a join, so no warning-fault pairs are materialized.
    """
    signals = readings_with_status(envelopes, "WARN", "FAULT")
    signals = signals.select(*READING_KEY, "status", F.lit(True).alias("is_affected"))
    signals_table = namespace.table("fault_signals")
    signals_table.create(
        signals.drop("is_affected").schema, DayPartitioning("day", "event_ts")
    )
    table = namespace.keyed_table(
        "warned_faults", ["device_id", "fault_ts"], DayPartitioning("day", "fault_ts")
    ).create(_find_faults_with_warnings(signals).schema)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df.distinct()) as new_df:
            combined_df = (
                new_df
                if signals_table.is_new()
                else new_df.unionByName(_filter_adjacent_signals(signals_table, new_df))
            )
            with cached(combined_df, eager=True):
                table.upsert(_find_faults_with_warnings(combined_df), load_id)
                signals_table.append_once(new_df.drop("is_affected"), load_id)

    update_derived_table(
        table, signals, namespace.checkpoint("warned_faults"), write_batch, after_write
    )
    return table


def _filter_adjacent_signals(signals_table: Table, new_df: DataFrame) -> DataFrame:
    """Return stored signals in the same or an adjacent 30-minute bucket as a new signal.

    A new signal affects its own bucket and the next. The previous one is needed only for lookback.
    """
    bucket = time_slot("event_ts", WARNING_LOOKBACK)
    buckets = (
        new_df.withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy("device_id", (bucket + F.col("step")).alias("slot"))
        .agg((F.max("step") >= 0).alias("is_affected"))
    )
    days = buckets.select(
        utc_day(F.timestamp_micros(F.col("slot") * to_micros(WARNING_LOOKBACK)))
    )
    stored_df = prune_day_partitions(signals_table.read(), "day", days).withColumn(
        "slot", bucket
    )
    return skew_safe_join(stored_df, buckets, ["device_id", "slot"]).select(
        *new_df.columns
    )


def _find_faults_with_warnings(signals: DataFrame) -> DataFrame:
    status_flags = signals.groupBy(*READING_KEY).agg(
        F.expr("any(status = 'WARN') AS warns"),
        F.expr("any(status = 'FAULT' AND is_affected) AS fails"),
    )
    warning_ts = F.when(F.col("warns"), F.col("event_ts"))
    warning_aggregates = {
        "warning_count": Total(F.col("warns").cast("int")),
        "first_warning_ts": Earliest(warning_ts),
        "last_warning_ts": Latest(warning_ts),
    }
    return (
        with_window_aggregates(status_flags, WARNING_LOOKBACK, warning_aggregates)
        .filter("fails AND warning_count > 0")
        .select("device_id", F.col("event_ts").alias("fault_ts"), *warning_aggregates)
    )


def _count_where(condition: Column) -> AggregateSpec:
    return F.sum, condition.cast("long")


def _reading_counts() -> dict[str, AggregateSpec]:
    return {
        "reading_count": (F.sum, F.lit(1)),
        "fault_count": _count_where(has_status("FAULT")),
    }


def _aggregate_incrementally(
    namespace: Namespace,
    table_name: str,
    stream: DataFrame,
    time_column: str,
    agg_specs: Mapping[str, AggregateSpec],
    derived_columns: Mapping[str, Column],
    after_write: AfterWrite | None,
) -> KeyedTable:
    """Maintain a stream's aggregates and `derived_columns` per turbine and `time_column`."""
    keys = ["device_id", time_column]
    agg_inputs = stream.select(
        *keys, *[column.alias(name) for name, (_, column) in agg_specs.items()]
    )
    aggregates = [
        agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items()
    ]

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*aggregates).withColumns(dict(derived_columns))

    table = namespace.keyed_table(
        table_name, keys, DayPartitioning("day", time_column)
    ).create(aggregate(agg_inputs).schema)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        if table.is_new():
            table.upsert(aggregate(batch_df), load_id)
            return
        with cached(aggregate(batch_df)) as new_df:
            stored_df = table.lookup(new_df, keys, utc_day(time_column))
            table.upsert(aggregate(new_df.unionByName(stored_df)), load_id)

    update_derived_table(
        table, agg_inputs, namespace.checkpoint(table_name), write_batch, after_write
    )
    return table
