"""Texts that only start like JSON, payloads that repeat a key, and other inputs made up for these tests."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from wikipulse import schemas
from wikipulse.operators import activity
from wikipulse.sources import event_log, feeds, languages, sinks
from wikipulse.sources.snapshots import SnapshotStore, StaleSnapshot
from wikipulse.sources import storage

T0 = datetime(2026, 10, 5)
EVENT = '"Date":"2026-10-05T00:00:00Z","IsBot":false,"Lang":"English"'


def test_trailing_text_is_not_json(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    payloads = {1: f"{{{EVENT}}} tail", 2: f"{{{EVENT}}}{{{EVENT}}}", 3: f"{{{EVENT}}}}}", 4: f"{{{EVENT}}}]", 5: f" {{{EVENT}}} \n", 6: f'{{{EVENT},"Lang":"German"}}',
                7: "[1]", 8: "", 9: None, 10: f'{{{EVENT}}},"x":1', 11: f"{{{EVENT}}},2"}
    log = spark.createDataFrame([(k, 0, T0, p) for k, p in payloads.items()], schemas.EVENT_LOG)
    assert {r.log_offset: r.reason for r in event_log.wire_event_rejects(log).collect()} == {
        1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json", 7: "not_json", 8: "not_json", 9: "null_payload", 10: "not_json", 11: "not_json"}


def test_frames_with_trailing_text_are_rejected(spark):
    frames = spark.createDataFrame([(1, "page-create", "message", "[1] x", "{}", T0), (2, "page-create", "message", "[1]", "{} x", T0),
                                    (3, "page-create", "message", '[1],"x":1', "{}", T0), (4, "page-create", "message", "[1]", '{},"x":1', T0)], schemas.FEED_FRAMES)
    assert {r.event_seq: r.reason for r in feeds.frame_rejects(frames).collect()} == {1: "bad_id", 2: "bad_data", 3: "bad_id", 4: "bad_data"}


@pytest.mark.parametrize("details", ['{"a":1} tail', '{"a":1},"x":1'])
def test_text_that_starts_like_an_object_survives_encoding(spark, details):
    event = (1, T0, "new", "English", "u", False, "p", True, details)
    payload = sinks.encode_wire_events(spark.createDataFrame(
        [event], "event_seq long, event_time timestamp, change_type string, lang string, user_name string, is_bot boolean, page_title string, is_revert boolean, revert_details string")).first().payload
    log = spark.createDataFrame([(1, 0, T0, payload)], schemas.EVENT_LOG)
    assert event_log.decode_wire_events(log).first().revert_details == details


def _events(spark, rows):
    return spark.createDataFrame(rows, "event_seq long, event_time timestamp, change_type string, lang string, user_name string, is_bot boolean, page_title string")


def test_series_with_steps_longer_than_its_range(spark):
    # Anchors are day 0, 2 and 4; events 12 and 36 hours after day 0 lie in no range and in day 2's.
    rows = [(1, T0 + timedelta(hours=12), "new", "English", "u", False, "p"), (2, T0 + timedelta(hours=36), "edit", "English", "u", False, "p"),
            (3, T0 + timedelta(hours=108), "new", "English", "u", False, "p")]
    iso = lambda days: (T0 + timedelta(days=days)).isoformat() + "Z"
    got = activity.trailing_day_series(_events(spark, rows), iso(0), iso(5), step=timedelta(days=2)).collect()
    assert [(r.anchor, r.pages_created, r.pages_modified) for r in got] == [(T0 + timedelta(days=2), 0, 1)]


def test_bursts_on_one_busy_hour(spark):
    quiet = [(k, T0 + timedelta(hours=k), "edit", "English", "u", False, "p") for k in range(24)]
    busy = [(100 + k, T0 + timedelta(hours=24, minutes=k), "edit", "English", "u", False, "p") for k in range(12)]
    few = [(200 + k, T0 + timedelta(hours=3, minutes=k), "edit", "English", "u", False, "q") for k in range(9)]
    got = activity.page_edit_bursts(_events(spark, quiet + busy + few)).collect()
    assert [(r.page_title, r.hour_start, r.events, r.baseline) for r in got] == [("p", T0 + timedelta(hours=24), 12, 1.0)]


def test_first_language_by_substring(spark):
    table = spark.createDataFrame([(1, "en", "English"), (2, "ik", "Inupiaq"), (3, "wi", "Made-up")], "priority int, code string, name string")
    hosts = spark.createDataFrame([("wiki.example",), ("zz.org",), ("",), (None,), ("en.wiki",)], "host string")
    got = {r.host: r.lang for r in languages.with_language_by_substring(hosts, table).collect()}
    assert got == {"wiki.example": "Inupiaq", "zz.org": "English", "": "English", None: "English", "en.wiki": "English"}


def test_snapshot_versions(spark):
    store = SnapshotStore(spark, storage.new_folder(spark, "snapshots"))
    table = lambda n: {"numbers": spark.range(n, n + 1), "copies": spark.range(n, n + 1)}
    value = lambda tables: {t.first()[0] for t in tables.values()}
    slow = store.write_version(T0, "trailing", table(1))
    store.publish(T0, "trailing", table(2))
    before = store.read_tables(T0, "trailing", ("numbers", "copies"))
    base = store.latest(T0, "trailing")[1]["commit"]
    store.commit(T0, "trailing", slow)  # started first, committed last
    assert value(before) == {2}
    assert value(store.read_tables(T0, "trailing", ("numbers", "copies"))) == {1}
    try:
        store.commit(T0, "trailing", slow, base=base)
    except StaleSnapshot:
        return
    raise AssertionError("a change of an old version was accepted")
