"""Analytics checked against brute force over small real tables, and laws between results."""

import os
from collections import defaultdict
from datetime import timedelta

import pytest

from wikipulse.operators import activity, components, statistics
from wikipulse.plans import catalog
from wikipulse.sources.event_log import decode_events
from wikipulse.sources.tables import read_event_log

AS_OF = "2026-11-01T00:00:00Z"


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return decode_events(read_event_log(spark, os.path.join(data_dir, "sf0.001", "event_log.parquet"))).cache()


@pytest.fixture(scope="module")
def rows(events):
    return events.collect()


def test_trailing_ranges_nest_and_user_types_sum_to_all(events):
    counts = {(r.time_range, r.dimension, r.dim_key): (r.pages_created, r.pages_modified)
              for r in statistics.count_table(events, AS_OF, "trailing").collect()}
    order = ["hour", "day", "week", "month"]
    for (tr, dim, key), (c, m) in counts.items():
        i = order.index(tr)
        if i < 3:
            bigger = counts.get((order[i + 1], dim, key), (0, 0))
            assert c <= bigger[0] and m <= bigger[1]
    for tr in order:
        total = counts.get((tr, "all", ""), (0, 0))
        parts = [counts.get((tr, "per-userType", k), (0, 0)) for k in ("true", "false")]
        assert (parts[0][0] + parts[1][0], parts[0][1] + parts[1][1]) == total


def test_tallies_sum_to_group_events(events):
    users = statistics.user_tally_table(events, AS_OF, "trailing")
    pages = statistics.page_tally_table(events, AS_OF, "trailing")
    u = {(r[0], r[1], r[2]): r[3] for r in users.groupBy("time_range", "dimension", "dim_key").sum("num_commits")
         .collect()}
    p = {(r[0], r[1], r[2]): r[3] for r in pages.groupBy("time_range", "dimension", "dim_key")
         .sum("num_modifications").collect()}
    assert u == p


def test_sessions_split_by_blocks_equal_brute_force(events, rows):
    by_user = defaultdict(list)
    for r in rows:
        by_user[r.user_name].append(r)
    expected = set()
    for user, evs in by_user.items():
        evs.sort(key=lambda r: r.event_time)
        start = prev = None
        cur = []
        for r in evs + [None]:
            if r is None or (prev is not None and r.event_time - prev > timedelta(minutes=30)):
                expected.add((user, start, prev, len(cur), len({x.page_title for x in cur if x.page_title}),
                              sum(1 for x in cur if x.is_bot)))
                cur, start = [], None
            if r is not None:
                start = start or r.event_time
                cur.append(r)
                prev = r.event_time
    for block in (timedelta(hours=1), timedelta(days=1)):
        got = {tuple(r) for r in activity.editor_sessions(events, block=block).collect()}
        assert got == expected


def test_components_equal_union_find(spark, events, rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_page = {}
    for r in rows:
        if not r.is_bot and r.user_name != "" and r.page_title is not None:
            find(r.page_title)
            if r.user_name in first_page:
                a, b = find(first_page[r.user_name]), find(r.page_title)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_page[r.user_name] = r.page_title
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    expected = {(p, min(g), len(g)) for g in groups.values() for p in g}
    got = {tuple(r) for r in components.connected_pages(spark, components.editor_page_edges(events)).collect()}
    assert got == expected


def test_approximate_editors_within_five_percent(events):
    exact = {(r.time_range, r.lang): r.editors
             for r in activity.distinct_editors_per_language(events, AS_OF).collect()}
    approx = {(r.time_range, r.lang): r.approx_editors
              for r in activity.approx_distinct_editors(events, AS_OF).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_editor_sketches_merge_across_parts(events):
    a = events.where("event_seq % 2 = 0")
    b = events.where("event_seq % 2 = 1")
    parts = activity.approx_editor_sketches(a, AS_OF).unionByName(activity.approx_editor_sketches(b, AS_OF))
    merged = {(r.time_range, r.lang): r.approx_editors for r in activity.merge_editor_sketches(parts).collect()}
    exact = {(r.time_range, r.lang): r.editors
             for r in activity.distinct_editors_per_language(events, AS_OF).collect()}
    for k, v in exact.items():
        assert abs(merged[k] - v) <= 0.05 * v


def test_quantiles_within_rank_error(events, rows):
    from wikipulse.functions.instants import to_utc_datetime

    hi = to_utc_datetime(AS_OF).replace(tzinfo=None)
    lo = hi - timedelta(hours=720)
    per = defaultdict(lambda: defaultdict(int))
    for r in rows:
        if r.lang is not None and lo < r.event_time <= hi:
            per[r.lang][r.user_name] += 1
    got = {r.lang: r for r in activity.edits_per_user_quantiles(events, AS_OF).collect()}
    assert got.keys() == per.keys()
    for lang, users in per.items():
        counts = list(users.values())
        u = len(counts)
        assert got[lang].users == u
        for q, p in ((0.5, got[lang].p50), (0.9, got[lang].p90), (0.99, got[lang].p99)):
            assert p in counts
            assert sum(1 for c in counts if c < p) <= (q + 0.01) * u
            assert sum(1 for c in counts if c <= p) >= (q - 0.01) * u


def test_snapshot_merge_equals_full_build_and_repeats_are_no_ops(spark, data_dir):
    from pyspark.sql import functions as F

    from wikipulse.plans.snapshot_merge import merge_slice, publish_base
    from wikipulse.sources import storage
    from wikipulse.sources.snapshots import SnapshotStore

    records = read_event_log(spark, os.path.join(data_dir, "sf0.001", "event_log.parquet"))
    full = statistics.count_table(decode_events(records), AS_OF, "trailing")
    cut = records.approxQuantile("log_offset", [0.3], 0.0)[0]
    store = SnapshotStore(spark, storage.new_folder(spark, "merge-test"))
    publish_base(spark, store, records.where(F.col("log_offset") < cut), AS_OF, "trailing")
    rest = records.where(F.col("log_offset") >= cut)
    once = merge_slice(spark, store, rest, AS_OF, "trailing")["counts"].select(*statistics.COUNT_COLUMNS)
    assert sorted(once.collect()) == sorted(full.collect())
    twice = merge_slice(spark, store, rest, AS_OF, "trailing")["counts"].select(*statistics.COUNT_COLUMNS)
    assert sorted(twice.collect()) == sorted(full.collect())


def test_bot_classifier_scores_every_eligible_user(spark, data_dir):
    out = catalog.bot_account_classifier(spark, os.path.join(data_dir, "sf0.01"))
    rows = out.collect()
    assert rows and all(0.0 <= r.p_bot <= 1.0 for r in rows)
    assert len({r.user_name for r in rows}) == len(rows)


def test_bot_classifier_held_out_auc(spark, data_dir):
    from wikipulse.operators import bot_classifier

    events = decode_events(read_event_log(spark, os.path.join(data_dir, "sf0.1", "event_log.parquet")))
    feats = bot_classifier.user_features(events)
    assert "user_name" not in bot_classifier.FEATURES and "is_bot" not in bot_classifier.FEATURES
    _, auc = bot_classifier.train_and_score(feats)
    assert auc is None or auc >= 0.9
