"""People's work on pages and stored summaries, against brute force on rows made up for these tests."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests.sql_compare import diff, duck
from wikipulse.operators import activity, editing, summaries
from wikipulse.plans import editor_catalog

T0 = datetime(2026, 10, 5)
SCHEMA = "event_seq long, event_time timestamp, log_time timestamp, change_type string, lang string, user_name string, is_bot boolean, page_title string"


def _busy_rows(n=6000):
    """Four days in which one user sends a third of all events and one page takes a third of them."""
    rng = random.Random(8)
    rows = []
    for k in range(n):
        at = T0 + timedelta(seconds=rng.randrange(4 * 86400))
        user = "busy" if rng.random() < 0.33 else rng.choice(["", *[f"u{i}" for i in range(400)]])
        page = "hot" if rng.random() < 0.33 else rng.choice([None, *[f"p{i}" for i in range(600)]])
        rows.append((k, at, at + timedelta(seconds=int(rng.expovariate(1 / 60)) - 5), rng.choice(["edit", "edit", "new", "log"]), rng.choice(["English", "German", None]),
                     user, rng.random() < 0.1, page))
    return rows


@pytest.fixture(scope="module")
def rows():
    return _busy_rows()


@pytest.fixture(scope="module")
def events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def _human(rows):
    return [r for r in rows if r[3] in ("edit", "new") and r[4] and r[5] and not r[6] and r[7] is not None]


def test_simultaneous_editors_of_a_busy_page(events, rows):
    edits = defaultdict(list)
    for r in _human(rows):
        edits[r[4], r[7]].append((r[1], r[5]))
    expected = {}
    for page, found in edits.items():
        # The number at work changes only where a stretch begins or ends.
        moments = sorted({m for t, _ in found for m in (t, t + timedelta(minutes=30))})
        at_work = [len({u for t, u in found if t <= m < t + timedelta(minutes=30)}) for m in moments]
        if max(at_work) > 1:
            shared = sum((b - a).total_seconds() for a, b, n in zip(moments, moments[1:], at_work) if n > 1)
            expected[page] = (max(at_work), moments[at_work.index(max(at_work))], shared)
    got = {(r.lang, r.page_title): (r.peak, r.peak_at, r.shared_s) for r in editing.simultaneous_editors(editing.page_edits(events)).collect()}
    assert got == expected and expected["English", "hot"][0] > 3


def test_editing_paths_of_a_busy_user(events, rows):
    last, moves = {}, defaultdict(list)
    for r in sorted(_human(rows), key=lambda r: (r[1], r[0])):
        before = last.get((r[4], r[5]))
        if before and r[1] - before[1] <= timedelta(minutes=30) and before[7] != r[7]:
            moves[r[4], before[7], r[7]].append(r[5])
        last[r[4], r[5]] = r
    left = Counter()
    for (lang, a, _), users in moves.items():
        left[lang, a] += len(users)
    got = {(r.lang, r.from_page, r.to_page): (r.moves, r.editors, r.share) for r in editing.editing_paths(editing.page_edits(events)).collect()}
    assert got == {k: (len(u), len(set(u)), len(u) / left[k[:2]]) for k, u in moves.items()} and len(got) > 500


@pytest.mark.parametrize("name", ["simultaneous_editors", "editing_paths", "changes_with_editor_profile"])
def test_larger_tables_match_sql(spark, data_dir, name):
    path = f"{data_dir}/sf0.01"
    only_spark, only_sql, n, _ = diff(getattr(editor_catalog, name)(spark, path), duck(path), getattr(editor_catalog, name.upper() + "_SQL"))
    assert n and not only_spark and not only_sql, (only_spark, only_sql)


def test_monthly_report(spark, rows):
    moved = [(*r[:1], r[1] + timedelta(days=26), *r[2:]) for r in rows]  # two days on either side of a month's end
    got = {(r.month, r.lang): tuple(r)[2:] for r in editing.monthly_wiki_report(spark.createDataFrame(moved, SCHEMA), 5, 100).collect()}
    expected, seen = {}, set()
    for month, lang in sorted({(r[1].date().replace(day=1), r[4]) for r in moved if r[4]}):
        here = [r for r in moved if r[1].date().replace(day=1) == month and r[4] == lang and r[3] in ("edit", "new")]
        people = Counter(r[5] for r in here if r[5] and not r[6])
        new = {(lang, u) for u in people} - seen
        seen |= new
        expected[month, lang] = (sum(r[3] == "edit" for r in here), sum(r[3] == "new" for r in here), sum(r[6] for r in here), len(people),
                                 sum(n >= 5 for n in people.values()), sum(n >= 100 for n in people.values()), len(new))
    assert got == expected and len(got) == 4


@pytest.mark.parametrize("lg_entries, allowed", [(summaries.EDITOR_LG_ENTRIES, 0), (7, 0.3)])
def test_editor_overlap_from_slices(events, rows, monkeypatch, lg_entries, allowed):
    monkeypatch.setattr(summaries, "EDITOR_LG_ENTRIES", lg_entries)  # 7: sketches too small for all editors of a day
    slices = [summaries.editor_days(events.where(f"event_seq % 3 = {k}")) for k in range(3)]
    days = summaries.merged_days(slices[0].unionByName(slices[1]).unionByName(slices[2]).unionByName(slices[1]))  # a slice told twice changes nothing
    on = defaultdict(set)
    for r in rows:
        if r[5] and not r[6]:
            on[r[1].date()].add(r[5])
    got = summaries.editor_overlap(days).collect()
    assert len(got) == 6
    for r in got:
        a, b = on[r.day_a], on[r.day_b]
        for estimate, exact in ((r.est_both, a & b), (r.est_only_a, a - b), (r.est_only_b, b - a)):
            assert abs(estimate - len(exact)) <= allowed * len(a | b)


def test_lag_quantiles_from_slices(spark, events, rows, monkeypatch):
    monkeypatch.setattr(summaries, "LAG_SKETCH_SIZE", 800)
    parts = summaries.lag_hours(events.where("event_seq < 2500")).unionByName(summaries.lag_hours(events.where("event_seq >= 2500")))
    hours = summaries.merged_hours(parts)
    asked = [(T0, T0 + timedelta(hours=7)), (T0, T0 + timedelta(days=5)), (T0, T0 + timedelta(days=5)), (T0 - timedelta(days=9), T0 - timedelta(days=8))]
    got = summaries.lag_quantiles(hours, spark.createDataFrame(asked, "span_start timestamp, span_end timestamp")).collect()
    assert len(got) == 2
    for r in got:
        lags = [(x[2] - x[1]).total_seconds() for x in rows if r.span_start <= x[2] < r.span_end]
        assert r.events == len(lags) and r.p50_s <= r.p90_s <= r.p99_s
        for q, value in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            assert sum(x < value for x in lags) <= (q + 0.005) * len(lags) and sum(x <= value for x in lags) >= (q - 0.005) * len(lags)
    with pytest.raises(ValueError):
        summaries.lag_quantiles(hours, spark.createDataFrame([(T0, T0 + timedelta(minutes=5))], "span_start timestamp, span_end timestamp"))


def test_heavy_pages_with_more_titles_than_are_tracked(spark):
    # Titles made up for the test: 40,000 rare ones around a few frequent ones.
    rows = spark.range(200_000).selectExpr(
        "timestamp'2026-10-05 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id % 3000) AS event_time",
        "CASE WHEN id % 100 < 20 THEN 'hot' WHEN id % 100 = 20 THEN 'warm' WHEN id % 250 = 21 THEN 'cool' WHEN id % 100 = 50 THEN NULL ELSE concat('t', id % 40000) END AS page_title")
    exact = {r.page_title: r["count"] for r in rows.groupBy("page_title").count().collect()}
    got = activity.heavy_pages(rows, "2026-10-05T01:00:00Z", tracked=10_000).where("time_range = 'day'").collect()
    assert {r.page_title for r in got} == {"hot", "warm"}
    assert all(abs(r.est_events - exact[r.page_title]) <= 200 for r in got)
