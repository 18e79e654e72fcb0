"""Restated days and replayed requests on small rows made up for the tests."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from wikipulse.operators.replay import count_steps, request_time_shares
from wikipulse.plans.daily_archive import archive_slice, read_activity
from wikipulse.sources import storage

NOON = datetime(2026, 10, 5, 12, tzinfo=timezone.utc)
RECORDS = "log_offset long, log_partition int, log_time timestamp, payload string"


def _record(offset, event_time, delay_hours, kind="new", lang="English"):
    payload = {"Date": event_time.strftime("%Y-%m-%dT%H:%M:%SZ"), "IsBot": False, "Type": kind, "Lang": lang}
    return offset, 0, event_time + timedelta(hours=delay_hours), json.dumps(payload)


def _all_rows(spark, folder):
    return sorted(tuple(r) for r in read_activity(spark, folder).collect())


def test_late_events_restate_only_their_days(spark, tmp_path):
    first = [_record(1, NOON, 0), _record(2, NOON, 1, "edit"), _record(3, NOON + timedelta(days=1), 0), _record(4, NOON, 0, "log")]
    late = [_record(5, NOON, 30, lang=None), _record(1, NOON, 0)]  # one late event, and one record that lands again
    folder = str(tmp_path / "archive")
    archive_slice(spark, spark.createDataFrame(first, RECORDS), folder)
    assert len(storage.list_names(spark, f"{folder}/activity/run=1")) == 3  # two days and the success mark
    archive_slice(spark, spark.createDataFrame(late, RECORDS), folder)
    found = _all_rows(spark, folder)
    day = {r[1:3]: r[3:7] for r in found if str(r[0]) == "2026-10-05"}
    assert day == {("all", ""): (1, 2, 1, 1), ("per-language", "English"): (1, 1, 1, 1), ("per-userType", "false"): (1, 2, 1, 1)}
    assert [n for n in storage.list_names(spark, f"{folder}/activity/run=2") if n.startswith("day=")] == ["day=2026-10-05"]

    archive_slice(spark, spark.createDataFrame(late, RECORDS), folder)
    assert _all_rows(spark, folder) == found
    other = str(tmp_path / "other")
    for part in (late, first):
        archive_slice(spark, spark.createDataFrame(part, RECORDS), other)
    assert _all_rows(spark, other) == found


def test_empty_slice_gives_an_empty_archive(spark, tmp_path):
    archive_slice(spark, spark.createDataFrame([], RECORDS), str(tmp_path / "empty"))
    assert _all_rows(spark, str(tmp_path / "empty")) == []


def test_requests_see_what_was_known_then(spark, tmp_path):
    hour = timedelta(hours=1)
    events = [
        (NOON, NOON, "new", "English", False),
        (NOON, NOON + hour / 2, "new", "German", True),     # known half an hour later
        (NOON + hour / 4, NOON + hour / 4, "new", None, False),
        (NOON, NOON + 2 * hour, "new", "French", False),    # known when it is already too old for the hour
        (NOON, None, "new", "Greek", False),
        (NOON, NOON, "edit", "English", False),
    ]
    path = "/api.wikiStats/hour/{}/countPagesCreated"
    times = [NOON - hour / 60, NOON, NOON + hour / 2, NOON + hour, NOON + 2 * hour]
    asked = [(k, t, "c", path.format("per-language")) for k, t in enumerate(times)] + [(9, NOON + hour / 2, "c", path.format("per-userType"))]
    requests = spark.createDataFrame([*asked, asked[1], (10, NOON, "c", "/nowhere")], "request_id long, requested_at timestamp, client string, path string")
    rows = request_time_shares(requests, spark.createDataFrame(
        events, "event_time timestamp, log_time timestamp, change_type string, lang string, is_bot boolean"), str(tmp_path / "steps"))
    assert {(r[0], r[1]): (r[2], round(r[3], 6)) for r in rows.collect()} == {
        (1, "English"): (1, 100.0), (2, "English"): (1, 33.333333), (2, "German"): (1, 33.333333), (9, "false"): (2, 66.666667), (9, "true"): (1, 33.333333)}


def test_steps_between_requests_are_summed(spark, tmp_path):
    # Events and requests crowd around the edges of seconds, minutes and hours.
    rng = random.Random(11)
    edges = [timedelta(seconds=s, microseconds=m) for s in (0, 1, 59, 60, 61, 1799, 3540, 3599, 3600, 7199) for m in (0, 1, 500_000, 999_999)]
    moment = lambda: NOON + rng.choice(edges)
    events = [(at, at + rng.choice([timedelta(0), timedelta(microseconds=1), timedelta(minutes=50)]), "new", rng.choice(["English", "German", None]), rng.random() < 0.5)
              for at in (moment() for _ in range(400))]
    requests = [(k, moment() + rng.choice([timedelta(0), timedelta(hours=1)]), "c", f"/api.wikiStats/hour/{rng.choice(['per-language', 'per-userType'])}/countPagesCreated") for k in range(60)]
    table = spark.createDataFrame(events, "event_time timestamp, log_time timestamp, change_type string, lang string, is_bot boolean")
    got = request_time_shares(spark.createDataFrame(requests, "request_id long, requested_at timestamp, client string, path string"), table, str(tmp_path / "steps"))
    expected = {}
    for k, t, _, path in requests:
        keys = Counter(lang if "language" in path else str(bot).lower() for at, known, _, lang, bot in events if known <= t and t - timedelta(hours=1) < at <= t)
        expected |= {(k, key): (n, round(n * 100 / keys.total(), 6)) for key, n in keys.items() if key is not None}
    assert {(r[0], r[1]): (r[2], round(r[3], 6)) for r in got.collect()} == expected and expected

    # A thousand events in an hour with one request: one sum before it and one after it, for each key.
    busy = spark.range(1000).selectExpr("timestamp_micros(1800000000000000 + id * 3500000) AS event_time", "event_time AS log_time", "'new' AS change_type", "'English' AS lang", "false AS is_bot")
    asked = spark.sql("SELECT 'day' AS time, 'per-language' AS filter, 'countPagesCreated' AS metric, 1800000000000000 + 1800500000 AS at")
    steps = count_steps(busy, asked).where("time = 'day' AND filter = 'per-language' AND n > 0").collect()
    assert sum(r.n for r in steps) == 1000 and len(steps) <= 3
    assert sum(r.n for r in steps if r.at <= 1_800_001_800_500_000) == 515
