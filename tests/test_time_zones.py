"""Results are instants and UTC text whatever the session time zone."""

import os

from tests.sql_compare import rows_of_spark
from wikipulse.operators import activity
from wikipulse.sources import sinks
from wikipulse.sources.event_log import decode_events
from wikipulse.sources.tables import read_event_log
from wikipulse.streaming.statistics import hourly_window_updates


def _results(spark, path):
    events = decode_events(read_event_log(spark, path))
    with_log = decode_events(read_event_log(spark, path), keep_log_columns=True)
    return (
        rows_of_spark(sinks.encode_wire_events(events)),
        rows_of_spark(hourly_window_updates(events).selectExpr("unix_micros(window_start)", "lang", "events")),
        rows_of_spark(activity.late_event_lag(with_log).selectExpr("unix_micros(hour_start)", "events", "late_1h")),
    )


def test_session_zone_does_not_change_results(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001", "event_log.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    utc = _results(spark, path)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = _results(spark, path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    # Instants are compared as epoch microseconds, payloads as text.
    assert utc == other
