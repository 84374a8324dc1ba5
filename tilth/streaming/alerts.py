"""Streaming alerts for out-of-range readings and inactive series."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lead,
    lit,
    unix_micros,
    unix_seconds,
    when,
)

from tilth.functions.clock import add_duration, local_date, format_month
from tilth.operators.calibration import calibrate, filter_out_of_range
from tilth.operators.localize import filter_usable_readings
from tilth.schema import SERIES_KEYS, SERIES_SCHEMA, TIMESTAMP, struct
from tilth.settings import Rules
from tilth.storage.location import Location
from tilth.storage.scratch import scratch_scope, stage
from tilth.storage.series_table import SeriesTable
from tilth.storage.table import Table
from tilth.streaming.job import StreamJob, append_to_table, create_heartbeat_stream

# A reading is expected every hour, but gateways upload once a day and up to an hour off schedule.
INACTIVITY_THRESHOLD = timedelta(hours=1 + 24 + 1)

# A session is a period in which a series kept reporting. An alert adds the period of inactivity that followed it.
_ACTIVITY_SESSION_SCHEMA = struct(
    SERIES_SCHEMA, first_contact=TIMESTAMP, last_contact=TIMESTAMP
)
_INACTIVITY_ALERT_SCHEMA = struct(
    _ACTIVITY_SESSION_SCHEMA, raised_at=TIMESTAMP, cleared_at=TIMESTAMP
)
_ACTIVITY_SESSION_KEYS = [*SERIES_KEYS, "first_contact"]


def anomaly_alerts(deliveries: DataFrame, output: Location, rules: Rules) -> StreamJob:
    """Append one alert per reading whose calibrated, uncapped value is out of range for its type."""
    alerts_df = filter_out_of_range(
        calibrate(filter_usable_readings(deliveries, rules), rules.calibration),
        rules.ranges,
    )
    return append_to_table(
        alerts_df.select(
            *SERIES_KEYS, "timestamp_dt", "value", "side", "expected", "source_file"
        ),
        output,
    )


def silence_alerts(
    deliveries: DataFrame,
    output: Location,
    rules: Rules,
    patience: timedelta = INACTIVITY_THRESHOLD,
    clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc),
) -> StreamJob:
    """Raise an alert each time a series receives no usable reading for longer than ``patience``.

    An alert stays in the ``open`` table from ``raised_at`` until the series reports again, then moves to ``cleared``.
    Every trigger calls ``clock``, with or without new data, so alerts open even if the whole fleet is inactive.
    Activity is measured by arrival time, so an incorrect device clock can neither raise nor suppress an alert. The
    result does not depend on micro-batch boundaries or ordering.
    """
    alert_store = _InactivityAlertStore(output, patience)

    def update_alerts(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            activity_df = stage(
                _preaggregate_by_period(batch_df.dropna(), patience),
                "contacts",
                output.spark,
            )
            alert_store.raise_overdue(clock(), alert_store.note(activity_df))

    activity_df = (
        filter_usable_readings(deliveries, rules)
        .select(*SERIES_KEYS, "arrived_at", "arrived_at")
        .toDF(*_ACTIVITY_SESSION_SCHEMA.names)
    )
    stream_df = activity_df.unionByName(
        create_heartbeat_stream(output.spark), allowMissingColumns=True
    )
    return StreamJob(
        stream_df.writeStream.foreachBatch(update_alerts), output, alert_store.alerts
    )


class _InactivityAlertStore:
    """Stores each series' latest session separately from its history, so that a delivery need not read the history."""

    def __init__(self, output: Location, patience: timedelta) -> None:
        self.patience = patience
        month_partition = {
            "month": format_month(local_date(col("first_contact"), "UTC"))
        }
        self.cleared = SeriesTable(
            Table(
                output / "cleared",
                _INACTIVITY_ALERT_SCHEMA,
                ["month"],
                _ACTIVITY_SESSION_KEYS,
                derived=month_partition,
            )
        )
        self.latest = SeriesTable(Table(output / "latest", _INACTIVITY_ALERT_SCHEMA))
        self.open = SeriesTable(
            Table(output / "open", _INACTIVITY_ALERT_SCHEMA, order_by=SERIES_KEYS)
        )
        # Maps each file of latest sessions to its next session timeout, in epoch seconds.
        self._due = output / "due.json"

    def alerts(self) -> DataFrame:
        state = when(col("cleared_at").isNull(), "open").otherwise("cleared")
        return (
            self.open.read()
            .union(self.cleared.read())
            .drop("first_contact")
            .withColumn("state", state)
        )

    def note(self, activity_df: DataFrame) -> list[str]:
        """Merge new activity into the stored sessions and return the affected files of the ``latest`` table.

        A session is written to its new table before it is removed from the old one, so an interruption loses no data.
        """
        files = self.latest.files_of(activity_df)
        if not files:
            return files
        latest_df = self.latest.read(files)
        history_files = self._history_before(activity_df, latest_df)
        existing_df = latest_df.union(self.cleared.read(history_files)).select(
            _ACTIVITY_SESSION_SCHEMA.names
        )
        sessions_df = stage(
            _merge_activity_sessions(existing_df.union(activity_df), self.patience),
            "spells",
        )
        cleared_df = sessions_df.where(col("cleared_at").isNotNull())
        self.cleared.upsert(cleared_df, _ACTIVITY_SESSION_KEYS)
        self.latest.replace(files, sessions_df.where(col("cleared_at").isNull()))
        if history_files:
            self.cleared.replace(
                history_files,
                self.cleared.read(history_files).join(
                    cleared_df, _ACTIVITY_SESSION_KEYS, "left_semi"
                ),
            )
        return files

    def raise_overdue(self, now: datetime, changed_files: Collection[str]) -> None:
        """Refresh the open alerts, reading only the files that have changed or passed their next timeout."""
        deadlines = self._due.read_json()
        files = sorted(
            {
                *changed_files,
                *(
                    file
                    for file, deadline in deadlines.items()
                    if deadline < now.timestamp()
                ),
            }
        )
        if files:
            latest_df = self.latest.read(files)
            is_overdue = col("raised_at") < lit(now)
            self.open.replace(files, latest_df.where(is_overdue))
            active_by_file = self.latest.placed(latest_df.where(~is_overdue)).groupBy(
                "file_name"
            )
            next_deadlines = dict(
                active_by_file.agg(unix_seconds(F.min("raised_at"))).collect()
            )
            self._due.write_json(
                {
                    file: deadline
                    for file, deadline in deadlines.items()
                    if file not in files
                }
                | next_deadlines
            )

    def _history_before(
        self, activity_df: DataFrame, latest_df: DataFrame
    ) -> list[str]:
        """Return the history files that may change. Only activity before a series' latest session can affect them."""
        session_starts_df = latest_df.select(
            *SERIES_KEYS, col("first_contact").alias("since")
        )
        out_of_order_df = activity_df.join(session_starts_df, list(SERIES_KEYS)).where(
            col("first_contact") < col("since")
        )
        self.cleared.table.recover()
        months = self.cleared.table.partitions()
        return [
            f"month={month}/{file}"
            for file in self.latest.files_of(out_of_order_df)
            for month in months
        ]


def _preaggregate_by_period(sessions_df: DataFrame, patience: timedelta) -> DataFrame:
    """Combine sessions that start in the same period, which would merge anyway, to bound the sort for a busy series."""
    period = floor(
        unix_micros("first_contact") / (patience / timedelta(microseconds=1))
    )
    return (
        sessions_df.groupBy(*SERIES_KEYS, period)
        .agg(*_contact_range_aggregates())
        .select(_ACTIVITY_SESSION_SCHEMA.names)
    )


def _merge_activity_sessions(sessions_df: DataFrame, patience: timedelta) -> DataFrame:
    """Merge sessions separated by a gap of at most ``patience``. Duplicate sessions count once."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("first_contact")
    previous_end = F.max("last_contact").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_silence", col("first_contact") > add_duration(previous_end, patience)
        )
        .withColumn("spell", count_if("after_silence").over(series_window))
        .groupBy(*SERIES_KEYS, "spell")
        .agg(*_contact_range_aggregates())
        .withColumn("raised_at", add_duration(col("last_contact"), patience))
        .withColumn("cleared_at", lead("first_contact").over(series_window))
    )


def _contact_range_aggregates() -> list[Column]:
    return [
        F.min("first_contact").alias("first_contact"),
        F.max("last_contact").alias("last_contact"),
    ]
