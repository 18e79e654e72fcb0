"""Redelivered records: the rule on made-up rows, in any arrival order and batching."""

import os
import random
import tempfile
from datetime import datetime, timedelta

import pytest

from wikipulse import schemas
from wikipulse.sources.tables import read_event_log
from wikipulse.streaming.dedup import judge_batch, kept_records, read_kept, run_redelivery

START = datetime(2026, 10, 1)


def _record(offset, minutes, payload, partition=0):
    return offset, partition, START + timedelta(minutes=minutes), payload


def _greedy(rows):
    by_payload, expected = {}, set()
    for offset, _, t, payload in set(rows):
        if payload is None or t is None:
            expected.add(offset)
        else:
            by_payload.setdefault(payload, []).append((t, offset))
    for records in by_payload.values():
        last = None
        for t, offset in sorted(records):
            if last is None or t - last > timedelta(minutes=10):
                expected.add(offset)
                last = t
    return expected


# Made up for the test: two log partitions, the second hours behind the first.
FAST = [_record(1, 600, "a"), _record(2, 605, "a"), _record(5, 611, "a"), _record(6, 640, None)]
SLOW = [_record(3, 0, "b", 1), _record(4, 1, None, 1), _record(7, 595, "a", 1), _record(8, 10, "b", 1), _record(9, 11, "b", 1), _record(9, 11, "b", 1)]


@pytest.mark.parametrize("batches", [[FAST, SLOW], [SLOW, FAST], [FAST + SLOW]])
def test_late_partitions_lose_nothing(spark, batches):
    source, folder = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="dedup-")
    for batch in batches:  # each call resumes from the checkpoint
        spark.createDataFrame(batch, schemas.EVENT_LOG).coalesce(1).write.mode("append").parquet(source)
        run_redelivery(read_event_log(spark, source, streaming=True), folder)
    got = [r.log_offset for r in read_kept(spark, folder).collect()]
    assert sorted(got) == [3, 4, 5, 6, 7, 9]
    assert sorted(got) == sorted(_greedy(FAST + SLOW))


def test_whole_log_equals_the_rule(spark, data_dir):
    log = read_event_log(spark, os.path.join(data_dir, "sf0.001", "event_log.parquet"))
    rows = [tuple(r) for r in log.select("log_offset", "log_partition", "log_time", "payload").collect()]
    got = [r.log_offset for r in kept_records(log).collect()]
    assert sorted(got) == sorted(_greedy(rows))


def test_judging_by_batch_equals_the_rule(spark):
    """Made-up payloads repeated across midnights, in shuffled batches, one of them replayed."""
    draw = random.Random(5)
    rows = [_record(n, draw.choice([draw.uniform(1400, 1480), draw.uniform(0, 4400)]), draw.choice("abc")) for n in range(150)]
    rows += [_record(1000 + n, 1380 + 7 * n, "steady") for n in range(450)]  # over three midnights without a gap
    rows += [_record(2000, 5, None), _record(2001, 1439.5, ""), (2002, 0, None, "a")] + rows[:20]
    draw.shuffle(rows)
    folder = tempfile.mkdtemp(prefix="dedup-")
    for number, part in enumerate([rows[:300], rows[300:310], rows[300:310], rows[310:]]):
        judge_batch(spark, folder, spark.createDataFrame(part, schemas.EVENT_LOG), number)
        if number == 1:
            judge_batch(spark, folder, spark.createDataFrame(part, schemas.EVENT_LOG), number)
            assert {r.log_offset for r in read_kept(spark, folder).collect()} == _greedy(rows[:310])
    got = [r.log_offset for r in read_kept(spark, folder).collect()]
    assert sorted(got) == sorted(_greedy(rows))


def test_state_holds_short_digests_of_payloads(spark, tmp_path):
    t = datetime(2026, 10, 1)
    records = spark.createDataFrame([(1, 0, t, "a" * 500), (2, 0, t, "a" * 500), (3, 0, t, None)], "log_offset long, log_partition int, log_time timestamp, payload string")
    judge_batch(spark, str(tmp_path), records, 0)
    for table in ("landed", "kept"):
        stored = spark.read.parquet(f"{tmp_path}/{table}").where("digest IS NOT NULL")
        assert {len(r.digest) for r in stored.collect()} == {20}
    assert sorted(r.log_offset for r in read_kept(spark, str(tmp_path)).collect()) == [1, 3]
