"""Streams over several micro-batches, restarts and replays equal the batch results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.sql_compare import rows_of_spark
from wikipulse.operators import statistics
from wikipulse.sources.event_log import decode_events, wire_event_rejects
from wikipulse.sources.tables import read_event_log
from wikipulse.streaming.changes import change_writer, read_latest
from wikipulse.streaming.statistics import StatisticsStream

AS_OF = "2026-11-01T00:00:00Z"


@pytest.fixture(scope="module")
def log_parts(spark, data_dir):
    """The smallest event log cut into three files by offset, in a fresh folder."""
    records = read_event_log(spark, os.path.join(data_dir, "sf0.001", "event_log.parquet"))
    folder = tempfile.mkdtemp(prefix="log-parts-")
    bounds = records.approxQuantile("log_offset", [1 / 3, 2 / 3], 0.0)
    parts = [records.where(F.col("log_offset") < bounds[0]),
             records.where((F.col("log_offset") >= bounds[0]) & (F.col("log_offset") < bounds[1])),
             records.where(F.col("log_offset") >= bounds[1])]
    # The first part again: copies of already-seen records in a later file.
    parts.append(records.where(F.col("log_offset") < bounds[0]).limit(50))
    paths = []
    for i, p in enumerate(parts):
        path = os.path.join(folder, f"part{i}")
        p.coalesce(1).write.parquet(path)
        paths.append(path)
    return records, paths


def _stream_from(spark, paths):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for i, p in enumerate(paths):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(p, f), os.path.join(folder, f"p{i}-{f}"))
    return folder


def test_stream_with_restart_equals_batch(spark, log_parts):
    records, paths = log_parts
    out = tempfile.mkdtemp(prefix="stats-stream-")
    src = tempfile.mkdtemp(prefix="stream-src-")
    job = StatisticsStream(spark, out, AS_OF, "trailing")
    for i, p in enumerate(paths):
        # Deliver one file per run: every run is a restart from the checkpoint.
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(p, f), os.path.join(src, f"p{i}-{f}"))
        job.run(read_event_log(spark, src, streaming=True, max_files_per_trigger=1))
    events = decode_events(records)
    assert rows_of_spark(job.counts()) == rows_of_spark(statistics.count_table(events, AS_OF, "trailing"))
    assert rows_of_spark(job.user_tallies()) == rows_of_spark(statistics.user_tally_table(events, AS_OF, "trailing"))
    assert rows_of_spark(job.page_tallies()) == rows_of_spark(statistics.page_tally_table(events, AS_OF, "trailing"))
    assert rows_of_spark(job.quarantine()) == rows_of_spark(wire_event_rejects(records))


def test_restart_with_other_anchor_is_refused(spark, log_parts):
    _, paths = log_parts
    out = tempfile.mkdtemp(prefix="stats-stream-")
    src = _stream_from(spark, paths[:1])
    StatisticsStream(spark, out, AS_OF, "trailing").run(read_event_log(spark, src, streaming=True), ("counts",))
    with pytest.raises(ValueError):
        StatisticsStream(spark, out, "2026-10-01T00:00:00Z", "trailing").run(
            read_event_log(spark, src, streaming=True), ("counts",))


def test_replayed_batch_does_not_double_count(spark):
    folder = tempfile.mkdtemp(prefix="changes-")
    write = change_writer(folder)
    write(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long"), 0)
    write(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    write(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    assert sorted(read_latest(spark, folder, ["k"]).collect()) == [("a", 5), ("b", 2)]


def test_compaction_keeps_the_snapshot(spark):
    from wikipulse.streaming.changes import compact

    folder = tempfile.mkdtemp(prefix="changes-")
    write = change_writer(folder)
    write(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long"), 0)
    write(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    assert compact(spark, folder, ["k"]) == 1
    write(spark.createDataFrame([("b", 7), ("c", 1)], "k string, n long"), 2)
    assert sorted(read_latest(spark, folder, ["k"]).collect()) == [("a", 5), ("b", 7), ("c", 1)]


def test_continuous_trigger_equals_batch(spark, log_parts):
    records, paths = log_parts
    out = tempfile.mkdtemp(prefix="stats-live-")
    src = _stream_from(spark, paths)
    job = StatisticsStream(spark, out, AS_OF, "trailing")
    queries = job.start(read_event_log(spark, src, streaming=True), {"processingTime": "1 second"})
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    events = decode_events(records)
    assert rows_of_spark(job.counts()) == rows_of_spark(statistics.count_table(events, AS_OF, "trailing"))


def test_feed_ingest_stream_restarts_without_loss_or_repeats(spark, data_dir):
    from wikipulse.schemas import FEED_EVENT_COLUMNS
    from wikipulse.sources.feeds import feed_ingest_events
    from wikipulse.sources.tables import read_feed_frames, read_languages
    from wikipulse.streaming.feeds import read_stream_events, run_feed_ingest_stream

    frames = read_feed_frames(spark, os.path.join(data_dir, "sf0.001", "feed_frames.parquet"))
    languages = read_languages(spark, os.path.join(data_dir, "sf0.001", "languages.parquet"))
    cut = frames.approxQuantile("event_seq", [0.5], 0.0)[0]
    parts = tempfile.mkdtemp(prefix="frame-parts-")
    frames.where(F.col("event_seq") < cut).coalesce(1).write.parquet(f"{parts}/a")
    frames.where(F.col("event_seq") >= cut).coalesce(1).write.parquet(f"{parts}/b")
    src, out = tempfile.mkdtemp(prefix="frame-src-"), tempfile.mkdtemp(prefix="frame-out-")
    for part in ("a", "b"):
        for f in os.listdir(f"{parts}/{part}"):
            if f.endswith(".parquet"):
                os.symlink(f"{parts}/{part}/{f}", f"{src}/{part}-{f}")
        run_feed_ingest_stream(spark, read_feed_frames(spark, src, streaming=True), languages, out)
    got = read_stream_events(spark, out).select(*FEED_EVENT_COLUMNS)
    expected = feed_ingest_events(frames, languages)
    assert rows_of_spark(got) == rows_of_spark(expected)
    assert spark.read.text(f"{out}/log").count() == expected.count()


def test_buckets_answer_any_whole_minute_anchor(spark, log_parts):
    from wikipulse.streaming.statistics import read_live_buckets, run_live_buckets, trailing_counts_from_buckets

    records, paths = log_parts
    folder = tempfile.mkdtemp(prefix="buckets-")
    run_live_buckets(spark, read_event_log(spark, _stream_from(spark, paths), streaming=True,
                                           max_files_per_trigger=2), folder)
    buckets = read_live_buckets(spark, folder, "counts")
    events = decode_events(records)
    for anchor in ("2026-10-20T13:37:00Z", "2026-10-31T23:59:00Z"):
        got = trailing_counts_from_buckets(buckets, anchor)
        assert rows_of_spark(got) == rows_of_spark(statistics.count_table(events, anchor, "trailing"))
    with pytest.raises(ValueError):
        trailing_counts_from_buckets(buckets, "2026-10-20T13:37:30Z")


def test_minute_tallies_survive_restarts_and_replays_without_state(spark, log_parts):
    from wikipulse.operators import ranking
    from wikipulse.streaming.statistics import leaderboards_from_buckets, read_live_buckets, run_live_buckets

    records, paths = log_parts
    folder, src, parts = tempfile.mkdtemp(prefix="tallies-"), tempfile.mkdtemp(prefix="stream-src-"), ("users", "pages")
    run = lambda: run_live_buckets(spark, read_event_log(spark, src, streaming=True, max_files_per_trigger=1), folder, parts=parts)
    for i, p in enumerate(paths):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(p, f), os.path.join(src, f"p{i}-{f}"))
        run()
    for part in parts:  # as if the job had stopped before it noted that its last micro-batch was done
        commits = f"{folder}/_checkpoints/{part}/commits"
        last = max(int(name) for name in os.listdir(commits) if name.isdigit())
        os.remove(f"{commits}/{last}")
        os.remove(f"{commits}/.{last}.crc")
        assert not os.path.exists(f"{folder}/_checkpoints/{part}/state")
    run()
    users, pages = [read_live_buckets(spark, folder, part) for part in parts]
    events = decode_events(records)
    for anchor in ("2026-10-20T13:37:00Z", AS_OF):
        boards = leaderboards_from_buckets(users, pages, [anchor], 5)
        keys = ["time_range", "dimension", "dim_key", "rank", "entity"]
        assert rows_of_spark(boards.where("board = 'users'").select(*keys, "is_bot", "score")) == rows_of_spark(
            ranking.top_users(statistics.user_tally_table(events, anchor, "trailing")))
        assert rows_of_spark(boards.where("board = 'pages'").select(*keys, "score")) == rows_of_spark(
            ranking.top_pages(statistics.page_tally_table(events, anchor, "trailing")))


def test_page_leaderboard_from_the_stream(spark, log_parts):
    from wikipulse.operators import ranking

    records, paths = log_parts
    out = tempfile.mkdtemp(prefix="stats-pages-")
    job = StatisticsStream(spark, out, AS_OF, "literal")
    job.run(read_event_log(spark, _stream_from(spark, paths), streaming=True), ("pages",))
    board = job.leaderboard("pages", 5).selectExpr("time_range", "dimension", "dim_key", "rank", "entity", "score")
    expected = ranking.top_pages(statistics.page_tally_table(decode_events(records), AS_OF, "literal"))
    assert rows_of_spark(board) == rows_of_spark(expected)
