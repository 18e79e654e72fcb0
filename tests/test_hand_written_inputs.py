"""Hand-written frames and wire payloads covering every drop, reject reason and default.

All frames, hosts, users and payloads below are made up for the test.
"""

import json
from datetime import datetime

import pytest

from wikipulse.schemas import EVENT_LOG, FEED_FRAMES, LANGUAGES
from wikipulse.sources import feeds
from wikipulse.sources.event_log import decode_events, wire_event_rejects
from wikipulse.sources.languages import uri_host, with_language_by_label, with_language_by_substring

T0 = datetime(2026, 10, 5, 12, 0, 0)
ID = '[{"topic":"t","partition":0}]'


def rc(uri="https://en.wikiverse.example/wiki/A", dt="2026-10-05T12:00:00Z", drop=(), **over):
    d = {"meta": {"uri": uri, "dt": dt}, "type": "edit", "title": "A b", "user": "Ann", "bot": False}
    for k in drop:
        if k.startswith("meta."):
            d["meta"].pop(k[5:])
        else:
            d.pop(k)
    d.update(over)
    return json.dumps(d)


def pc(uri="https://de.lexicon.example/wiki/A", drop=(), **over):
    d = {"meta": {"uri": uri, "dt": "2026-10-05T12:00:00Z"}, "page_title": "A_b",
         "performer": {"user_text": "Ann", "user_is_bot": False}}
    for k in drop:
        d.pop(k)
    d.update(over)
    return json.dumps(d)


FRAMES = [
    (1, "recentchange", "error", ID, rc()),
    (2, "recentchange", "", ID, ""),
    (3, "recentchange", "message", ID, " "),
    (4, "recentchange", "message", ID, "  "),
    (5, "recentchange", "message", "[{bad", rc()),
    (6, "recentchange", "message", ID, "{bad"),
    (7, "recentchange", "message", ID, rc(drop=("meta.uri",))),
    (8, "recentchange", "message", ID, rc(drop=("meta.dt",))),
    (9, "recentchange", "message", ID, rc(dt="2026-10-05")),
    (10, "recentchange", "message", ID, rc(drop=("title",))),
    (11, "page-create", "message", ID, pc(drop=("performer",))),
    (12, "recentchange", "message", ID, rc(bot=None)),
    (13, "recentchange", "message", ID, rc(user=None)),
    (14, "page-create", "message", ID, pc()),
    (15, "page-create", "message", ID, pc(rev_is_revert=True, rev_revert_details={"z": 1, "a": [2]})),
    (16, "recentchange", "message", ID, rc(uri="https://ja.wikiverse.example/wiki/B", type="new", title="A_b")),
    (17, "recentchange", "message", ID, rc(uri="https://commons.mediabank.example/wiki/C")),
    (18, "recentchange", "message", ID, rc()),
]

REASONS = {5: "bad_id", 4: "bad_data", 6: "bad_data", 7: "missing_uri", 8: "missing_date", 9: "bad_date",
           10: "missing_key", 11: "missing_key", 12: "null_bot"}


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame([(s, f, e, i, d, T0) for s, f, e, i, d in FRAMES], FEED_FRAMES)


@pytest.fixture(scope="module")
def languages(spark):
    # A small made-up table, in lookup order.
    rows = [(1, "af", "Afrikaans"), (2, "am", "Amharic"), (3, "de", "German"), (4, "en", "English"),
            (5, "ja", "Japanese")]
    return spark.createDataFrame(rows, LANGUAGES)


def test_message_frames_and_rejects(frames):
    kept = {r.event_seq for r in feeds.message_frames(frames).collect()}
    assert kept == set(range(4, 19))
    got = {r.event_seq: r.reason for r in feeds.frame_rejects(frames).collect()}
    assert got == REASONS


def test_normalized_events(frames, languages):
    ev = {r.event_seq: r for r in feeds.feed_ingest_events(frames, languages).collect()}
    assert set(ev) == {13, 14, 15, 16, 17, 18}
    assert ev[13].user_name == "" and ev[13].is_revert is None and ev[13].revert_details is None
    assert (ev[14].change_type, ev[14].is_revert, ev[14].revert_details) == ("", False, "")
    assert ev[14].page_title == "A_b" and ev[14].lang == "German"
    assert ev[15].is_revert is True and json.loads(ev[15].revert_details) == {"z": 1, "a": [2]}
    assert ev[16].lang == "Japanese" and ev[17].lang == "English"
    assert ev[18].event_time == T0


def test_language_rules(spark, frames, languages):
    uris = spark.createDataFrame([("https://EN.Wikiverse.example:443/wiki/A",), ("https://de.lexicon.example?x=1",),
                                  ("no-scheme/path",), (None,)], "uri string")
    got = [r.h for r in uris.select(uri_host(uris["uri"]).alias("h")).collect()]
    assert got == ["en.wikiverse.example", "de.lexicon.example", "", ""]
    df = spark.createDataFrame([("en.wikiverse.example",), ("ja.wikiverse.example",), ("commons.mediabank.example",),
                                ("",), ("af.lexicon.example",)], "host string")
    label = {r.host: r.lang for r in with_language_by_label(df, languages).collect()}
    sub = {r.host: r.lang for r in with_language_by_substring(df, languages).collect()}
    assert label == {"en.wikiverse.example": "English", "ja.wikiverse.example": "Japanese",
                     "commons.mediabank.example": "English", "": "English", "af.lexicon.example": "Afrikaans"}
    assert sub == {"en.wikiverse.example": "Amharic", "ja.wikiverse.example": "Amharic",
                   "commons.mediabank.example": "Amharic", "": "English", "af.lexicon.example": "Afrikaans"}


def test_cap_counts_valid_events_only(spark, languages):
    rows = [(1, "recentchange", "message", ID, rc()), (2, "recentchange", "message", ID, rc(bot=None)),
            (3, "recentchange", "message", ID, rc()), (4, "recentchange", "message", ID, rc()),
            (5, "page-create", "message", ID, pc())]
    frames = spark.createDataFrame([(s, f, e, i, d, T0) for s, f, e, i, d in rows], FEED_FRAMES)
    capped = feeds.cap_per_feed(feeds.feed_ingest_events(frames, languages), 2)
    assert sorted(r.event_seq for r in capped.collect()) == [1, 3, 5]


def test_cross_feed_pairs(spark, frames, languages):
    events = feeds.valid_feed_events(feeds.classify_frames(frames), languages, keep_host=True)
    # Frame 16 is a creation on ja.wikiverse.example; no page create shares its host.
    assert feeds.cross_feed_duplicates(events).count() == 0
    assert {r.event_seq for r in feeds.creations_missing_from_recent_changes(events).collect()} == {14, 15}


PAYLOADS = [
    (1, None, "null_payload"),
    (2, "{bad", "not_json"),
    (3, "[1, 2]", "not_json"),
    (4, '{"IsBot": false}', "missing_date"),
    (5, '{"Date": null, "IsBot": false}', "missing_date"),
    (6, '{"Date": "2026-10-01", "IsBot": false}', "bad_date"),
    (7, '{"Date": "2026-10-01T00:00:00", "IsBot": false}', "bad_date"),
    (8, '{"Date": "2026-10-01T00:00:00Z"}', "missing_bot"),
    (9, '{"Date": "2026-10-01T00:00:00Z", "IsBot": null}', "missing_bot"),
    (10, '{"Date": "2026-10-01T00:00:00Z", "IsBot": "true"}', "bad_bot"),
    (11, '{"Date": "2026-10-01T02:00:00.1234567+02:00", "IsBot": true, "Comment": "x", "UserName": null}', None),
    (11, '{"Date": "2026-10-01T02:00:00.1234567+02:00", "IsBot": true, "Comment": "x", "UserName": null}', None),
    (12, ' \n{"Date": "2026-10-01T00:00:00Z", "IsBot": false, "Lang": "english ", "RevertDetails": {"b": 1}}', None),
]


def test_wire_payloads(spark):
    recs = spark.createDataFrame([(o, 0, T0, p) for o, p, _ in PAYLOADS], EVENT_LOG)
    reasons = {r.log_offset: r.reason for r in wire_event_rejects(recs).collect()}
    assert reasons == {o: why for o, _, why in PAYLOADS if why}
    ev = {r.event_seq: r for r in decode_events(recs).collect()}
    assert set(ev) == {11, 12}
    assert ev[11].event_time == datetime(2026, 10, 1, 0, 0, 0, 123456)
    assert ev[11].user_name == "" and ev[11].change_type == "" and ev[11].lang is None
    assert ev[12].lang == "english " and ev[12].revert_details == '{"b":1}'


def test_cap_is_exact_across_bucket_edges(spark, data_dir, languages):
    import os

    from wikipulse.sources.tables import read_feed_frames

    frames = read_feed_frames(spark, os.path.join(data_dir, "sf0.001", "feed_frames.parquet"))
    events = feeds.feed_ingest_events(frames, languages).cache()
    by_feed = {}
    for r in events.orderBy("event_seq").collect():
        by_feed.setdefault(r.feed, []).append(r.event_seq)
    for n in (0, 1, 37, 10_000):
        expected = sorted(s for seqs in by_feed.values() for s in seqs[:n])
        for bucket in (1, 3, 16, 1 << 20):
            got = sorted(r.event_seq for r in feeds.cap_per_feed(events, n, bucket).collect())
            assert got == expected, (n, bucket)
