"""Change history and forecast on small rows made up for the tests."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from wikipulse.plans import catalog
from wikipulse.operators.content import content_growth
from wikipulse.plans.event_history import build_event_history
from wikipulse.operators.forecast import hourly_activity_forecast
from wikipulse.streaming.statistics import leaderboards_from_buckets

START = datetime(2026, 10, 5, 12, tzinfo=timezone.utc)


def _payload(**fields):
    return json.dumps({"Date": "2026-10-05T11:00:00Z", "IsBot": False, "UserName": "Ann", "PageTitle": "A B", "Lang": "English", **fields})


def test_history_merges_creations_and_repairs_names(spark, tmp_path):
    payloads = [
        _payload(Type="new"),
        _payload(PageTitle="A_B", Lang=" english", IsRevert=True),       # the same creation, from the other feed
        _payload(Type="new"),                                            # a retry within ten minutes
        _payload(Type="edit"), _payload(Type="edit", Extra=1),           # edits are never merged
        _payload(Type="new", Lang=None), _payload(IsRevert=False, Lang=None),
        _payload(Type="log", Lang="Klingon "), "{broken", None,
    ]
    rows = [(k, 0, START + timedelta(seconds=k), p) for k, p in enumerate(payloads)]
    records = spark.createDataFrame(rows + rows[:1], "log_offset long, log_partition int, log_time timestamp, payload string")
    languages = spark.createDataFrame([(2, "en", "ENGLISH"), (1, "xx", "English")], "priority int, code string, name string")
    found = {r["event_seq"]: r for r in build_event_history(spark, records, languages, str(tmp_path / "h")).collect()}
    assert sorted(found) == [0, 3, 4, 5, 6, 7]
    assert (found[0]["change_type"], found[0]["lang"], found[0]["page_title"], found[0]["is_revert"]) == ("new", "English", "A B", True)
    assert [found[k]["change_type"] for k in (3, 4, 5, 6, 7)] == ["edit", "edit", "new", "new", "log"]
    assert found[3]["is_revert"] is None and found[6]["is_revert"] is False and found[7]["lang"] == "Klingon "
    quarantined = spark.read.parquet(str(tmp_path / "h" / "quarantine"))
    assert {(r["log_offset"], r["reason"]) for r in quarantined.collect()} == {(8, "not_json"), (9, "null_payload")}


def test_forecast_averages_the_days_that_the_log_covers(spark):
    cut = datetime(2026, 10, 10, tzinfo=timezone.utc)
    rows = [("A", cut - timedelta(days=d, hours=-3), cut - timedelta(days=d, hours=-3)) for d in (1, 2, 2, 4)]
    rows += [("A", cut + timedelta(hours=3), cut + timedelta(days=2)), ("B", cut + timedelta(hours=1), cut + timedelta(hours=1))]
    events = spark.createDataFrame(rows, "lang string, event_time timestamp, log_time timestamp")
    found = {(r["lang"], r["h"]): (r["forecast"], r["actual"]) for r in hourly_activity_forecast(events, cut).withColumn(
        "h", ((F.unix_micros("hour_start") / 3_600_000_000) % 24).cast("int")).collect()}
    assert len(found) == 24 and found["A", 3] == (1.0, 1) and found["A", 4] == (0.0, 0)
    with pytest.raises(ValueError):
        hourly_activity_forecast(events, cut + timedelta(hours=1))


def test_forecast_beats_the_day_before(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    cut = datetime(2026, 10, 31, tzinfo=timezone.utc)
    rows = catalog.hourly_activity_forecast(spark, tables).select("lang", F.unix_micros("hour_start").alias("t"), "forecast", "actual").collect()
    events = catalog._all_events(spark, tables, keep_log_columns=True).where(F.col("log_time") < F.lit(cut))
    before = {(r["lang"], r["t"]): r["count"] for r in events.groupBy(
        "lang", ((F.floor(F.unix_micros("event_time") / 3_600_000_000) + 24) * 3_600_000_000).alias("t")).count().collect()}
    error = sum((r["forecast"] - r["actual"]) ** 2 for r in rows)
    plain = sum((before.get((r["lang"], r["t"]), 0) - r["actual"]) ** 2 for r in rows)
    assert rows and error <= 0.7 * plain, (error, plain)


def test_leaderboards_refuse_part_minutes(spark):
    with pytest.raises(ValueError):
        leaderboards_from_buckets(spark.range(1), spark.range(1), ["2026-10-15T12:00:30Z"])


def test_growth_counts_repeated_frames_once_and_needs_whole_lengths(spark):
    def data(lengths: str) -> str:
        return ('{"meta": {"uri": "https://de.wiki.example/a", "dt": "2026-10-05T23:59:59Z"}, "type": "edit", "title": "T", '
                f'"user": "Ann", "bot": false, "length": {lengths}}}')

    lengths = ['{"old": 10, "new": 15}', '{"old": 10, "new": 15}', '{"old": 9, "new": 2}', '{"old": null, "new": 3}', '{"new": 4}',
               '{"old": 1, "new": 2.0}', '{"old": 1e1, "new": 20}', '{"old": "1", "new": 2}', '{"old": 5}']
    ids = [0, 0, 2, 3, 4, 5, 6, 7, 8]
    frames = spark.createDataFrame([(k, "recentchange", "message", f"[{i}]", data(x), START) for k, (i, x) in enumerate(zip(ids, lengths))],
                                   "event_seq long, feed string, event string, id string, data string, received_at timestamp")
    languages = spark.createDataFrame([(1, "de", "German")], "priority int, code string, name string")
    rows = content_growth(frames, languages).collect()
    assert [(str(r["day"]), r["lang"], r["changes"], r["added"], r["removed"]) for r in rows] == [("2026-10-05", "German", 4, 12, 7)]
