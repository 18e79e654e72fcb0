"""Whole-log reports on one small log whose results were worked out by hand.

All users, pages and requests are made up for the test.  The reports' anchor is
2026-11-01T00:00:00Z, a Sunday.
"""

import json
import tempfile
from datetime import date, datetime

import pytest

from wikipulse.plans import catalog
from wikipulse.schemas import API_REQUESTS, EVENT_LOG


def _event(date_, user, kind, lang, title, bot=False, **more):
    return json.dumps({"Date": date_, "UserName": user, "Type": kind, "Lang": lang, "PageTitle": title, "IsBot": bot, **more})


AT = lambda day, hour=0, minute=0, month=10: datetime(2026, month, day, hour, minute)
LOG = [
    (10, 0, AT(31, 23, 40), _event("2026-10-31T23:30:00Z", "ann", "new", "English", "Owl", IsRevert=False)),
    (11, 0, AT(31, 23, 50), _event("2026-10-31T23:45:00Z", "ann", "edit", "English", "Owl")),
    (11, 0, AT(31, 23, 50), _event("2026-10-31T23:45:00Z", "ann", "edit", "English", "Owl")),
    (13, 0, AT(31, 23, 45), _event("2026-10-31T12:00:00Z", "rob", "new", "German", "Elm", True, IsRevert=True)),
    (14, 0, AT(31, 23, 55), "not json"),
    (20, 1, AT(28), _event("2026-10-27T00:00:00Z", "ann", "new", "German", "Fir", True)),
    (21, 1, AT(29), _event("2026-10-20T00:00:00Z", "eve", "new", "English", "Bat", IsRevert=True)),
    (22, 1, AT(29), _event("2026-10-27T00:00:00Z", "eve", "edit", "English", "Bat")),
    (23, 1, AT(29), _event("2026-10-27T00:00:01Z", "eve", "log", None, "Bat")),
]
REQUESTS = [
    (1, AT(1), "a", "/api.wikiStats/day/per-language/countPagesCreated/?x=1"),
    (1, AT(1), "a", "/api.wikiStats/day/per-language/countPagesCreated/?x=1"),
    (2, AT(2), "b", "/api.wikiStats/day/per-language/countPagesCreated"),
    (3, AT(3), "b", "/api.wikiStats/week/per-userType/true/mostActiveUsers"),
    (4, AT(4), "b", None),
    (5, AT(4), "b", "/stats/day/per-language/countPagesCreated"),
    (6, AT(4), "b", "/api.wikiStats/day"),
    (7, AT(4), "b", "/api.wikiStats/Day/per-language/countPagesCreated"),
    (8, AT(4), "b", "/api.wikiStats/day/all/countPagesCreated"),
    (9, AT(4), "b", "/api.wikiStats/day/per-language/mostActiveUsers"),
]
EN, DE = "English", "German"

EXPECTED = {
    "revert_rate_per_language": [(EN, 2, 1, 0.5), (DE, 1, 1, 1.0)],
    "range_event_counts": [("hour", 2, 1, 1), ("day", 3, 2, 1), ("week", 6, 3, 2), ("month", 7, 4, 2)],
    "user_first_last_seen": [
        ("ann", AT(27), AT(31, 23, 45), 3, 2, True), ("rob", AT(31, 12), AT(31, 12), 1, 1, True),
        ("eve", AT(20), datetime(2026, 10, 27, 0, 0, 1), 3, 1, False)],
    "creation_to_first_edit": [
        (10, EN, "Owl", AT(31, 23, 30), AT(31, 23, 45), 15.0), (13, DE, "Elm", AT(31, 12), None, None),
        (20, DE, "Fir", AT(27), None, None), (21, EN, "Bat", AT(20), AT(27), 7 * 24 * 60.0)],
    "log_partition_health": [
        (0, 5, 4, 1, 10, 14, 1, AT(31, 23, 40), AT(31, 23, 55), 1), (1, 4, 4, 0, 20, 23, 0, AT(28), AT(29), 0)],
    "weekly_share_change": [(EN, 100 / 3, 100.0, 100 / 3 - 100), (DE, 200 / 3, 0.0, 200 / 3)],
    "editor_retention": [
        (date(2026, 10, 19), 0, 1, 1, 1.0), (date(2026, 10, 19), 1, 1, 1, 1.0), (date(2026, 10, 26), 0, 1, 1, 1.0)],
    "api_request_rejects": [
        (4, "null_path"), (5, "bad_prefix"), (6, "bad_shape"), (7, "bad_time"), (8, "bad_filter"), (9, "bad_metric")],
    "api_route_usage": [
        ("day", "per-language", "countPagesCreated", 2, 2, 0, AT(1), AT(2)), ("week", "per-userType", "mostActiveUsers", 1, 1, 1, AT(3), AT(3))],
    "language_user_type_cross": [
        ("hour", EN, False, 2, 1, 1), ("day", EN, False, 2, 1, 1), ("day", DE, True, 1, 1, 0), ("week", EN, False, 3, 1, 2),
        ("week", DE, True, 2, 2, 0), ("month", EN, False, 4, 2, 2), ("month", DE, True, 2, 2, 0)],
}


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="expected-")
    spark.createDataFrame(LOG, EVENT_LOG).coalesce(1).write.parquet(f"{folder}/event_log.parquet")
    spark.createDataFrame(REQUESTS, API_REQUESTS).coalesce(1).write.parquet(f"{folder}/api_requests.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_report_has_the_expected_rows(spark, tables, name):
    result = getattr(catalog, name)(spark, tables)
    if name == "api_request_rejects":
        result = result.select("request_id", "reason")
    plain = lambda rows: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=str)
    assert plain(result.collect()) == plain(EXPECTED[name])
