"""Encoders round-trip through the decoder; the published log holds what was appended."""

import json
import os
import tempfile

from tests.sql_compare import rows_of_spark
from wikipulse.schemas import EVENT_COLUMNS
from wikipulse.sources import sinks
from wikipulse.sources.event_log import decode_events
from wikipulse.sources.tables import read_event_log


def test_wire_encoding_round_trips(spark, data_dir):
    records = read_event_log(spark, os.path.join(data_dir, "odd", "event_log.parquet")) \
        if os.path.isdir(os.path.join(data_dir, "odd")) else \
        read_event_log(spark, os.path.join(data_dir, "sf0.001", "event_log.parquet"))
    events = decode_events(records)
    encoded = sinks.encode_wire_events(events)
    relanded = encoded.selectExpr("event_seq AS log_offset", "0 AS log_partition",
                                  "CAST(NULL AS TIMESTAMP) AS log_time", "payload")
    again = decode_events(relanded).select(*EVENT_COLUMNS)

    def canon(df):
        out = []
        for r in df.collect():
            d = list(r)
            rd = d[-1]
            if rd is not None and rd.startswith("{"):
                d[-1] = json.dumps(json.loads(rd), sort_keys=True)
            out.append(tuple(d))
        return sorted(out, key=repr)

    assert canon(again) == canon(events.select(*EVENT_COLUMNS))


def test_publish_appends_gzip_lines(spark, data_dir):
    events = decode_events(read_event_log(spark, os.path.join(data_dir, "sf0.001", "event_log.parquet")))
    payloads = sinks.encode_wire_events(events)
    folder = tempfile.mkdtemp(prefix="published-") + "/log"
    sinks.publish_payloads(payloads, folder)
    assert all(f.endswith(".gz") for f in os.listdir(folder) if f.startswith("part-"))
    once = rows_of_spark(sinks.read_published(spark, folder))
    assert once == rows_of_spark(payloads.select("payload"))
    sinks.publish_payloads(payloads, folder)
    twice = rows_of_spark(sinks.read_published(spark, folder))
    assert all(twice[k] == 2 * v for k, v in once.items())


def test_tally_documents_parse_back(spark):
    users = spark.createDataFrame([("month", "all", "", "ann", True, 3)],
                                  "time_range string, dimension string, dim_key string, user_name string, "
                                  "is_bot boolean, num_commits long")
    pages = spark.createDataFrame([("month", "all", "", None, 2)],
                                  "time_range string, dimension string, dim_key string, page_title string, "
                                  "num_modifications long")
    docs = {r.kind: json.loads(r.payload) for r in sinks.encode_tallies(users, pages).collect()}
    assert docs["user"] == {"UserName": "ann", "IsBot": True, "NumCommits": 3}
    assert docs["page"] == {"NumModifications": 2}


def test_kafka_columns_become_log_records(spark):
    from wikipulse.sources.tables import records_from_kafka

    # Made-up Kafka rows for the test.
    raw = spark.createDataFrame([(7, 1, None, bytearray(b'{"Date":"2026-10-01T00:00:00Z","IsBot":false}'))],
                                "offset long, partition int, timestamp timestamp, value binary")
    rec = records_from_kafka(raw)
    assert rec.columns == ["log_offset", "log_partition", "log_time", "payload"]
    ev = decode_events(rec).collect()
    assert len(ev) == 1 and ev[0].event_seq == 7 and ev[0].is_bot is False


def test_documents_parse_back_to_their_rows(spark, data_dir):
    from wikipulse.operators import answers, documents, ranking, statistics

    as_of = "2026-11-01T00:00:00Z"
    events = decode_events(read_event_log(spark, os.path.join(data_dir, "sf0.001", "event_log.parquet")))
    counts = statistics.count_table(events, as_of, "trailing")
    docs = {(r.time_range, r.dimension, r.metric): json.loads(r.document)
            for r in documents.share_documents(counts).collect()}
    for metric, column in answers.COUNT_METRICS.items():
        for r in answers.share_table(counts, column).collect():
            assert abs(docs[(r.time_range, r.dimension, metric)][r.dim_key] - r.pct) <= 1e-12 * r.pct
    assert sum(len(d) for d in docs.values()) == sum(
        answers.share_table(counts, c).count() for c in answers.COUNT_METRICS.values())

    users = ranking.top_users(statistics.user_tally_table(events, as_of, "trailing"))
    pages = ranking.top_pages(statistics.page_tally_table(events, as_of, "trailing"))
    boards = {(r.time_range, r.dimension, r.dim_key, r.metric): json.loads(r.document)
              for r in documents.leaderboard_documents(users, pages).collect()}
    expected_users = {}
    for r in users.orderBy("rank").collect():
        expected_users.setdefault((r.time_range, r.dimension, r.dim_key, "mostActiveUsers"), []).append(
            {"UserName": r.user_name, "IsBot": r.is_bot, "NumCommits": r.num_commits})
    expected_pages = {}
    for r in pages.orderBy("rank").collect():
        doc = {"NumModifications": r.num_modifications}
        if r.page_title is not None:
            doc["Title"] = r.page_title
        expected_pages.setdefault((r.time_range, r.dimension, r.dim_key, "mostActivePages"), []).append(doc)
    assert boards == {**expected_users, **expected_pages}
