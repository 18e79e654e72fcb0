"""Hand-written events at the edges of ranges, nulls, late flags and ties."""

from datetime import datetime

import pytest

from wikipulse.operators import answers, ranking, statistics
from wikipulse.operators.ranges import range_tags
from wikipulse.schemas import EVENT

AS_OF = "2024-03-31T12:00:00Z"

ROWS = [
    (1, "2024-03-31 11:30:00", "new", "English", "ann", False, "Alpha"),
    (2, "2024-03-31 11:40:00", "edit", "English", "ann", False, "Alpha"),
    (3, "2024-03-31 12:00:00", "edit", "German", "bot1", True, "Alpha"),
    (4, "2024-03-31 11:00:00", "new", "German", "bot1", True, "Beta"),
    (5, "2024-03-30 12:00:00", "new", "English", "cy", False, "Gamma"),
    (6, "2024-03-24 12:00:00", "edit", "French", "dee", False, "Delta"),
    (7, "2024-03-01 12:00:00", "new", "French", "eve", False, "Epsilon"),
    (8, "2024-03-31 11:45:00", "", "English", "fay", False, "Zeta"),
    (9, "2024-03-31 11:50:00", "log", "English", "", False, "Eta"),
    (10, "2024-03-31 11:55:00", "new", None, "gus", False, "Theta"),
    (11, "2024-03-31 11:10:00", "edit", "English", "ann", True, "Beta"),
    (12, "2024-03-31 13:59:59", "edit", "English", "hal", False, "Iota"),
    (13, "2024-03-31 14:00:00", "edit", "English", "hal", False, "Iota"),
]

IN_RANGE = {
    "trailing": {"hour": {1, 2, 3, 8, 9, 10, 11}, "day": {1, 2, 3, 4, 8, 9, 10, 11},
                 "week": {1, 2, 3, 4, 5, 8, 9, 10, 11}, "month": {1, 2, 3, 4, 5, 6, 8, 9, 10, 11}},
    "literal": {"hour": set(range(1, 13)), "day": set(range(1, 14)), "week": set(range(1, 14)),
                "month": set(range(1, 14))},
}


@pytest.fixture(scope="module")
def events(spark):
    rows = [(s, datetime.fromisoformat(t), ct, lang, user, bot, title, None, None)
            for s, t, ct, lang, user, bot, title in ROWS]
    return spark.createDataFrame(rows, EVENT)


@pytest.mark.parametrize("mode", ["trailing", "literal"])
def test_range_membership(events, mode):
    tags = range_tags(events, AS_OF, mode).collect()
    for r, expected in IN_RANGE[mode].items():
        assert {t.event_seq for t in tags if t.time_range == r} == expected, r


def test_counts_and_shares(events):
    counts = statistics.count_table(events, AS_OF, "trailing")
    row = counts.where("time_range = 'month' AND dimension = 'all'").first()
    assert (row.pages_created, row.pages_modified) == (4, 4)
    created = {r.dim_key: r.pct for r in answers.count_shares(counts, "month", "per-language",
                                                               "countPagesCreated").collect()}
    assert created == {"English": 50.0, "German": 25.0}
    by_type = {r.dim_key: r.pct for r in answers.count_shares(counts, "month", "per-userType",
                                                               "countPagesCreated").collect()}
    assert by_type == {"false": 75.0, "true": 25.0}
    modified = {r.dim_key: r.pct for r in answers.count_shares(counts, "month", "per-language",
                                                                "countPagesModified").collect()}
    assert modified == {"English": 50.0, "French": 25.0, "German": 25.0}
    mod_type = {r.dim_key: r.pct for r in answers.count_shares(counts, "month", "per-userType",
                                                                "countPagesModified").collect()}
    assert mod_type == {"false": 50.0, "true": 50.0}


def test_leaderboards(events):
    users = statistics.user_tally_table(events, AS_OF, "trailing")
    top = ranking.top_users(users).where("time_range = 'month' AND dimension = 'all'").orderBy("rank").collect()
    assert [(r.user_name, r.num_commits) for r in top] == [("ann", 3), ("bot1", 2), ("", 1), ("cy", 1), ("dee", 1)]
    assert top[0].is_bot is True
    pages = statistics.page_tally_table(events, AS_OF, "trailing")
    top_p = ranking.top_pages(pages).where("time_range = 'month' AND dimension = 'all'").orderBy("rank").collect()
    assert [(r.page_title, r.num_modifications) for r in top_p] == [
        ("Alpha", 3), ("Beta", 2), ("Delta", 1), ("Eta", 1), ("Gamma", 1)]
    assert answers.top_users_for(users, "month", "per-userType", "English").count() == 0


def test_unknown_parameters_are_errors(events):
    counts = statistics.count_table(events, AS_OF, "trailing")
    with pytest.raises(ValueError):
        answers.count_scan(counts, "year", "per-language", "countPagesCreated")
    with pytest.raises(ValueError):
        answers.count_scan(counts, "month", "per-country", "countPagesCreated")
    with pytest.raises(ValueError):
        answers.count_scan(counts, "month", "per-language", "countpagescreated")
    with pytest.raises(ValueError):
        statistics.count_table(events, AS_OF, "calendar")
    assert answers.count_lookup(counts, "month", "per-language", "countPagesCreated", "english").count() == 0
