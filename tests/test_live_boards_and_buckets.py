"""Streams that keep boards, buckets and pairs current, over records and frames made up for these tests."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from wikipulse import schemas
from wikipulse.operators import answers
from wikipulse.operators.ranking import top_pages, top_users
from wikipulse.operators.statistics import count_table, page_tally_table, user_tally_table
from wikipulse.plans import catalog, sql_functions
from wikipulse.sources import storage
from wikipulse.sources.event_log import decode_events
from wikipulse.streaming import calendar_buckets, creation_pairs

T0 = datetime(2026, 10, 1)
ANCHORS = [T0 + timedelta(days=d, hours=h) for d, h in ((0, 7), (2, 0), (3, 5), (9, 23), (20, 1), (31, 12))]


def _record(rng, offset):
    at = T0 + timedelta(seconds=rng.randrange(10 * 86400) if rng.random() < 0.9 else rng.randrange(40) * 3600)  # some exactly on the hour
    user = rng.choice(["busy", "busy", "", *[f"u{k:02}" for k in range(30)]])
    page = rng.choice(["hot", "hot", None, *[f"p{k:02}" for k in range(40)]])
    event = {"Date": at.isoformat() + "Z", "IsBot": rng.random() < 0.3, "Lang": rng.choice(["English", "English", "German", None]), "UserName": user,
             "PageTitle": page, "Type": rng.choice(["new", "edit", "log"])}
    return offset, 0, at + timedelta(minutes=1), json.dumps(event)


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """Two folders with the same records: all slices, and the first two only.  Slices overlap, and every slice has late events."""
    rng = random.Random(4)
    records = [_record(rng, k) for k in range(1500)]
    folder = str(tmp_path_factory.mktemp("log"))
    for number, part in enumerate((records[:600], records[500:1100], records[1100:] + records[:10])):
        spark.createDataFrame(part, schemas.EVENT_LOG).coalesce(1).write.parquet(f"{folder}/slice{number}")
    return folder


def _stream(spark, log, slices):
    return spark.readStream.schema(schemas.EVENT_LOG).option("maxFilesPerTrigger", 1).parquet(f"{log}/slice[{slices}]")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _plain_boards(events, anchor):
    as_of, cols = anchor.isoformat() + "Z", ["board", "time_range", "dimension", "dim_key", "rank", "entity", "score"]
    users = top_users(user_tally_table(events, as_of, "trailing")).withColumns({"entity": F.col("user_name"), "score": F.col("num_commits"), "board": F.lit("users")})
    pages = top_pages(page_tally_table(events, as_of, "trailing")).withColumns({"entity": F.col("page_title"), "score": F.col("num_modifications"), "board": F.lit("pages")})
    return users.select(cols).unionByName(pages.select(cols))


def test_calendar_buckets_answer_any_minute(spark, log, tmp_path):
    for slices in ("0-1", "0-2"):
        calendar_buckets.run_calendar_buckets(spark, _stream(spark, log, slices), str(tmp_path))
    events = decode_events(spark.read.schema(schemas.EVENT_LOG).parquet(f"{log}/slice[0-2]")).cache()
    anchors = [*ANCHORS, T0 + timedelta(days=5, hours=3, minutes=17), T0 + timedelta(days=9, minutes=1)]
    got = calendar_buckets.range_counts(calendar_buckets.read_buckets(spark, str(tmp_path)), anchors)
    expected = None
    for anchor in anchors:
        one = count_table(events, anchor.isoformat() + "Z", "trailing").withColumn("as_of", F.lit(anchor).cast("timestamp"))
        expected = one if expected is None else expected.unionByName(one)
    cols = ["as_of", "time_range", "dimension", "dim_key", "pages_created", "pages_modified"]
    assert _rows(got.select(cols)) == _rows(expected.select(cols))
    with pytest.raises(ValueError):
        calendar_buckets.range_counts(got, ["2026-10-05T00:00:30Z"])


def test_a_month_takes_under_200_buckets():
    size, day = calendar_buckets.LEVELS, 86_400_000_000
    for minutes in [*range(0, 1440, 7), 1439]:
        until = 20_000 * day + minutes * 60_000_000
        parts = calendar_buckets.covering(until - 30 * day, until)
        assert sum((b - a) // size[level] for level, a, b in parts) < 200
        assert sorted(a for _, a, _ in parts)[1:] == sorted(b for _, _, b in parts)[:-1] and sum(b - a for _, a, b in parts) == 30 * day


def _frame(seq, feed, received, title, user="u", at=T0):
    uri = {"uri": "https://de.wikiverse.example/x", "dt": at.isoformat() + "Z"}
    if feed == "page-create":
        data = {"meta": uri, "page_title": title, "performer": {"user_text": user, "user_is_bot": False}}
    else:
        data = {"meta": uri, "type": "new", "title": title, "user": user, "bot": False}
    return seq, feed, "message", "[1]", json.dumps(data), received


@pytest.mark.parametrize("batches", [[99], [1, 2, 3, 4, 5, 6, 7, 8], [3, 7]])
def test_creations_pair_once_in_any_batching(spark, tmp_path, batches):
    minute = lambda m: T0 + timedelta(minutes=m)
    frames = [_frame(1, "page-create", minute(0), "A_b"), _frame(2, "recentchange", minute(60), "A b"),  # exactly the wait apart
              _frame(3, "page-create", minute(61), "A_b"), _frame(4, "recentchange", minute(70), None), _frame(5, "page-create", minute(71), None),
              _frame(6, "page-create", minute(100), "late"), _frame(7, "recentchange", minute(161), "late"), (8, "page-create", "", "", "", minute(161))]
    for number, (a, b) in enumerate(zip([0, *batches], [*batches, 99])):
        if frames[a:b]:
            creation_pairs.pair_batch(spark, str(tmp_path), spark.createDataFrame(frames[a:b], schemas.FEED_FRAMES), number, 3_600_000_000)
    got = {(r.pc_seq, r.rc_seq): (r.page_title, r.delay_s) for r in creation_pairs.read_pairs(spark, str(tmp_path)).collect()}
    assert got == {(1, 2): ("A_b", -3600.0), (3, 2): ("A_b", 60.0), (None, 4): (None, None), (5, None): (None, None), (6, None): ("late", None)}
    left = spark.read.parquet(str(tmp_path / "open")).orderBy(F.desc("batch_id")).first()
    assert left.event_seq == 7  # all others have been forgotten


def test_questions_in_sql_equal_the_library(spark, log):
    events = decode_events(spark.read.schema(schemas.EVENT_LOG).parquet(f"{log}/slice[0-2]"))
    as_of = ANCHORS[3].isoformat() + "Z"
    tables = {"counts": count_table(events, as_of, "trailing").cache(), "users": user_tally_table(events, as_of, "trailing").cache(), "pages": page_tally_table(events, as_of, "trailing").cache()}
    sql_functions.register_statistics(spark, tables)
    asked = [("week", "per-language", "countPagesCreated", None), ("day", "per-userType", "countPagesModified", None), ("month", "per-language", "mostActiveUsers", "English"),
             ("week", "per-userType", "mostActivePages", "true"), ("week", "per-userType", "mostActivePages", "nobody"), ("year", "per-language", "countPagesCreated", None)]
    got = _rows(sql_functions.answered_routes(spark, spark.createDataFrame(asked, "time string, filter string, metric string, key string")))
    expected = [(*q, None, r.dim_key, r.pct) for q in asked[:2] for r in answers.count_shares(tables["counts"], *q[:3]).collect()]
    expected += [(*asked[2], r.rank, r.user_name, float(r.num_commits)) for r in answers.top_users_for(tables["users"], "month", "per-language", "English").collect()]
    expected += [(*asked[3], r.rank, r.page_title, float(r.num_modifications)) for r in answers.top_pages_for(tables["pages"], "week", "per-userType", "true").collect()]
    assert got == sorted(expected, key=repr)
    one = spark.sql("SELECT * FROM activity_count('week', 'per-language', 'countPagesCreated', 'English')").first()
    assert one["count"] == answers.count_lookup(tables["counts"], "week", "per-language", "countPagesCreated", "English").first()["count"]


def test_stored_statistics_outlive_sessions_and_follow_the_log(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "tables")
    write = lambda offset: spark.createDataFrame(
        [(offset, 0, T0, '{"Date":"2026-10-31T12:00:00Z","IsBot":false,"Lang":"English","Type":"edit"}')], schemas.EVENT_LOG).write.mode("append").parquet(f"{folder}/event_log.parquet")
    write(1)
    assert catalog.count_scan(spark, folder).first()["count"] == 1
    # Another session has a working folder of its own beside this one's.
    own = storage.work_root(spark)
    monkeypatch.setattr(storage, "work_root", lambda _: own.rsplit("/", 1)[0] + "/another-session")
    monkeypatch.setattr(catalog, "build_statistics", None)  # it answers without reading the log
    assert catalog.count_scan(spark, folder).first()["count"] == 1
    monkeypatch.undo()
    write(2)
    assert catalog.count_scan(spark, folder).first()["count"] == 2
