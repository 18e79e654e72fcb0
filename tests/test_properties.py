"""Properties over generated events: encoding round-trips; results ignore input partitioning."""

import json
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.sql_compare import rows_of_spark
from wikipulse.operators import statistics
from wikipulse.schemas import EVENT, EVENT_COLUMNS
from wikipulse.sources import sinks
from wikipulse.sources.event_log import decode_events

BASE = datetime(2026, 10, 20, tzinfo=timezone.utc)
text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
details = st.one_of(st.none(), st.just(""), text,
                    st.dictionaries(st.sampled_from(["a", "b", "z"]), st.integers(-5, 5), min_size=1).map(
                        lambda d: json.dumps(d, sort_keys=True, separators=(",", ":"))))
event = st.tuples(
    st.integers(0, 40 * 24 * 3600 * 1_000_000).map(lambda us: (BASE - timedelta(microseconds=us)).replace(tzinfo=None)),
    st.sampled_from(["new", "edit", "log", "", "New"]),
    st.one_of(st.none(), st.sampled_from(["English", "german", "English ", "日本語"])),
    st.one_of(st.just(""), text),
    st.booleans(),
    st.one_of(st.none(), text),
    st.one_of(st.none(), st.booleans()),
    details,
)


def _frame(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], EVENT)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(event, min_size=1, max_size=40))
def test_encoding_round_trips(spark, rows):
    events = _frame(spark, rows)
    relanded = sinks.encode_wire_events(events).selectExpr(
        "event_seq AS log_offset", "0 AS log_partition", "CAST(NULL AS TIMESTAMP) AS log_time", "payload")
    back = decode_events(relanded).select(*EVENT_COLUMNS)
    assert rows_of_spark(back) == rows_of_spark(events)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(event, min_size=1, max_size=60), parts=st.integers(1, 7))
def test_counts_ignore_partitioning(spark, rows, parts):
    events = _frame(spark, rows)
    as_of = "2026-10-20T00:00:00Z"
    for mode in ("trailing", "literal"):
        a = statistics.count_table(events, as_of, mode)
        b = statistics.count_table(events.repartition(parts), as_of, mode)
        assert rows_of_spark(a) == rows_of_spark(b)
        ua = statistics.user_tally_table(events.repartition(parts, "user_name"), as_of, mode)
        assert rows_of_spark(ua) == rows_of_spark(statistics.user_tally_table(events, as_of, mode))
