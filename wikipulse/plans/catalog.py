"""The named queries: each takes (spark, tables_dir) and returns a DataFrame.

tables_dir holds the landed tables as <name>.parquet.  Parameters that the
service takes per request (anchor, mode, range, key) have the defaults below;
each function documents what it answers.  Constants ending in _SQL state the
same result in DuckDB SQL over views named like the tables; the tests compare
the two.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.operators import (
    accounting, activity, answers, bot_classifier, components, content, documents, forecast, ranking, replay, retention, statistics,
)
from wikipulse.operators.dimensions import dimension_keys as _dimension_keys
from wikipulse.operators.dimensions import sql_dimension_keys
from wikipulse.operators.ranges import range_filter as _range_filter
from wikipulse.operators.ranges import range_tags as _range_tags
from wikipulse.operators.ranges import sql_in_range, widest_range
from wikipulse.plans.daily_archive import archive_slice, read_activity
from wikipulse.plans.event_history import build_event_history
from wikipulse.plans.feed_ingest import run_feed_ingest
from wikipulse.plans.statistics_build import build_statistics, publish_statistics, stored_counts
from wikipulse.sources import event_log as log
from wikipulse.sources import requests, sinks
from wikipulse.sources import storage
from wikipulse.sources.snapshots import SnapshotStore
from wikipulse.sources import feeds as _feeds
from wikipulse.sources.languages import with_language_by_label, with_language_by_substring
from wikipulse.plans.snapshot_merge import merge_slice, publish_base
from wikipulse.streaming.changes import read_latest
from wikipulse.streaming.dedup import read_kept, run_redelivery
from wikipulse.streaming.feeds import read_stream_events, run_feed_ingest_stream
from wikipulse.streaming.statistics import (
    StatisticsStream, decode_to_folder, leaderboards_from_buckets, read_decoded_events, read_live_buckets, run_live_buckets, run_window_counts, trailing_counts_from_buckets,
)
from wikipulse.streaming.statistics import watermarked_hourly_counts as watermarked_hourly_counts_job
from wikipulse.sources.tables import read_api_requests, read_event_log, read_feed_frames, read_languages

# Anchor for the statistics: the end of the landed activity span (UTC).
AS_OF = "2026-11-01T00:00:00Z"
MODE = "trailing"
SHARE_TIME = "week"
BOARD_TIME = "month"
LANGUAGE_KEY = "English"
USER_TYPE_KEY = "true"
LOOKUP = ("week", "per-language", "countPagesCreated", "English")
SCAN = ("day", "per-language", "countPagesModified")
RANGE_FILTER_RANGE = "day"
BOARD_ANCHORS = ("2026-10-15T12:00:00Z", AS_OF)
FORECAST_CUT = "2026-10-31T00:00:00Z"

# Event columns that each kind of statistic reads.
COUNTED = ["event_time", "change_type", "lang", "is_bot"]
BY_USER = ["event_time", "lang", "is_bot", "user_name"]
BY_PAGE = ["event_time", "lang", "is_bot", "page_title"]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _records(spark, tables_dir):
    return read_event_log(spark, table_path(tables_dir, "event_log"))


def _events(spark, tables_dir, where=None, columns=None):
    return log.decode_events(_records(spark, tables_dir), where=where, columns=columns)


def _windowed_events(spark, tables_dir, as_of=AS_OF, mode=MODE, extra=None, columns=None):
    cond = widest_range(F.col("event_time"), as_of, mode)
    if extra is not None:
        cond = cond & extra
    return _events(spark, tables_dir, cond, columns)


def _stat_sql(select: str, as_of=AS_OF, mode=MODE) -> str:
    return "WITH " + log.DECODED_EVENTS_SQL + statistics.sql_statistics_ctes(as_of, mode) + select


# ---------------------------------------------------------------- decoding

def decode_wire_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed change events of the log, one per distinct log_offset."""
    return log.decode_wire_events(_records(spark, tables_dir))


DECODE_WIRE_EVENTS_SQL = log.DECODE_WIRE_EVENTS_SQL


def wire_event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records that cannot become events, with the first failing reason."""
    return log.wire_event_rejects(_records(spark, tables_dir))


WIRE_EVENT_REJECTS_SQL = log.WIRE_EVENT_REJECTS_SQL

# ---------------------------------------------------------------- ranges and groups


def range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events in the trailing day before the anchor."""
    cond = widest_range(F.col("event_time"), AS_OF, MODE)
    return _range_filter(_events(spark, tables_dir, cond), RANGE_FILTER_RANGE, AS_OF, MODE)


RANGE_FILTER_SQL = "WITH " + log.DECODED_EVENTS_SQL + f"""
SELECT event_seq, event_time, change_type, lang, user_name, is_bot, page_title, is_revert, revert_details
FROM events WHERE {sql_in_range(RANGE_FILTER_RANGE, AS_OF, MODE)}
"""


def range_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(event_seq, time_range) for every trailing range each event falls in."""
    return _range_tags(_windowed_events(spark, tables_dir, AS_OF, "trailing", columns=["event_time"]), AS_OF, "trailing")


RANGE_TAGS_SQL = "WITH " + log.DECODED_EVENTS_SQL + statistics.sql_statistics_ctes(AS_OF, "trailing") + """
SELECT event_seq, time_range FROM ranged
"""


def range_tags_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(event_seq, time_range) for every range the literal date test lets through."""
    return _range_tags(_windowed_events(spark, tables_dir, AS_OF, "literal", columns=["event_time"]), AS_OF, "literal")


RANGE_TAGS_LITERAL_SQL = "WITH " + log.DECODED_EVENTS_SQL + statistics.sql_statistics_ctes(AS_OF, "literal") + """
SELECT event_seq, time_range FROM ranged
"""


def dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(event_seq, dimension, dim_key) for the all, per-language and per-userType groups."""
    return _dimension_keys(_events(spark, tables_dir, columns=["lang", "is_bot"]))


DIMENSION_KEYS_SQL = "WITH " + log.DECODED_EVENTS_SQL + """
SELECT event_seq, 'all' AS dimension, '' AS dim_key FROM events
UNION ALL SELECT event_seq, 'per-language', lang FROM events WHERE lang IS NOT NULL
UNION ALL SELECT event_seq, 'per-userType', CASE WHEN is_bot THEN 'true' ELSE 'false' END FROM events
"""


def range_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, creations and modifications in each range; every range has a row."""
    return statistics.range_event_counts(_windowed_events(spark, tables_dir, columns=["event_time", "change_type"]), AS_OF, MODE)


RANGE_EVENT_COUNTS_SQL = "WITH " + log.DECODED_EVENTS_SQL + statistics.sql_statistics_ctes(AS_OF, MODE) + """
, names(time_range) AS (VALUES ('hour'), ('day'), ('week'), ('month'))
SELECT n.time_range, count(r.event_seq)::BIGINT AS events,
       count(r.event_seq) FILTER (WHERE r.change_type = 'new')::BIGINT AS created,
       count(r.event_seq) FILTER (WHERE r.change_type = 'edit')::BIGINT AS modified
FROM names n LEFT JOIN ranged r ON r.time_range = n.time_range GROUP BY n.time_range
"""

# ---------------------------------------------------------------- counts and tallies


def _counted_events(spark, tables_dir, as_of=AS_OF, mode=MODE):
    return _windowed_events(spark, tables_dir, as_of, mode, F.col("change_type").isin("new", "edit"), COUNTED)


def pages_created_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page creations per range and group."""
    return statistics.pages_created_counts(statistics.count_table(_counted_events(spark, tables_dir), AS_OF, MODE))


PAGES_CREATED_COUNTS_SQL = _stat_sql(
    "SELECT time_range, dimension, dim_key, pages_created FROM counts WHERE pages_created > 0")


def pages_modified_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page modifications per range and group."""
    return statistics.pages_modified_counts(statistics.count_table(_counted_events(spark, tables_dir), AS_OF, MODE))


PAGES_MODIFIED_COUNTS_SQL = _stat_sql(
    "SELECT time_range, dimension, dim_key, pages_modified FROM counts WHERE pages_modified > 0")


def user_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's events per range and group, with the latest bot flag."""
    return statistics.user_tally_table(_windowed_events(spark, tables_dir, columns=BY_USER), AS_OF, MODE)


USER_TALLIES_SQL = _stat_sql("SELECT * FROM user_tallies")


def page_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page title's events per range and group."""
    return statistics.page_tally_table(_windowed_events(spark, tables_dir, columns=BY_PAGE), AS_OF, MODE)


PAGE_TALLIES_SQL = _stat_sql("SELECT * FROM page_tallies")


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most active users of every range and group."""
    return ranking.top_users(user_tallies(spark, tables_dir), 5)


TOP_USERS_SQL = _stat_sql(ranking.SQL_TOP_USERS.format(k=5))


def top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most active pages of every range and group."""
    return ranking.top_pages(page_tallies(spark, tables_dir), 5)


TOP_PAGES_SQL = _stat_sql(ranking.SQL_TOP_PAGES.format(k=5))

# ---------------------------------------------------------------- stored statistics


def _store_root(spark, tables_dir: str) -> str:
    """One store for each folder of tables; later sessions find it again."""
    return f"{storage.lasting_root(spark)}/statistics-{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"


def _build(spark, tables_dir, as_of=AS_OF, mode=MODE):
    source = {"source": storage.fingerprint(spark, table_path(tables_dir, "event_log"))}
    return build_statistics(spark, _records(spark, tables_dir), _store_root(spark, tables_dir), as_of, mode, extra=source)


def statistics_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store all 48 results for the anchor; return the stored counts table."""
    return stored_counts(_build(spark, tables_dir))


STATISTICS_BUILD_SQL = _stat_sql("SELECT * FROM counts")


def statistics_cube_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 48 results under the literal date test; the stored counts table."""
    return stored_counts(_build(spark, tables_dir, AS_OF, "literal"))


STATISTICS_CUBE_LITERAL_SQL = _stat_sql("SELECT * FROM counts", AS_OF, "literal")


def materialize_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store counts, user and page tallies in place of the earlier snapshot for the anchor; read the counts back."""
    return stored_counts(_build(spark, tables_dir))


MATERIALIZE_STATISTICS_SQL = STATISTICS_BUILD_SQL


def stored_statistics(spark, tables_dir) -> dict[str, DataFrame]:
    """The stored statistics for the anchor; they are built only where there are none, or the log's files have changed since."""
    store = SnapshotStore(spark, _store_root(spark, tables_dir))
    found = store.latest(AS_OF, MODE)
    if found is None or found[1].get("source") != storage.fingerprint(spark, table_path(tables_dir, "event_log")):
        return _build(spark, tables_dir)
    return store.read_tables(AS_OF, MODE, ("counts", "users", "pages"))


def count_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One key of one stored count result (English creations in the trailing week)."""
    time, dim, metric, key = LOOKUP
    return answers.count_lookup(stored_statistics(spark, tables_dir)["counts"], time, dim, metric, key)


COUNT_LOOKUP_SQL = _stat_sql(f"""
SELECT time_range, dimension, dim_key, {answers.COUNT_METRICS[LOOKUP[2]]} AS count FROM counts
WHERE time_range = '{LOOKUP[0]}' AND dimension = '{LOOKUP[1]}' AND dim_key = '{LOOKUP[3]}'
  AND {answers.COUNT_METRICS[LOOKUP[2]]} > 0
""")


def count_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key of one stored count result (per-language modifications in the trailing day)."""
    time, dim, metric = SCAN
    return answers.count_scan(stored_statistics(spark, tables_dir)["counts"], time, dim, metric)


COUNT_SCAN_SQL = _stat_sql(f"""
SELECT time_range, dimension, dim_key, {answers.COUNT_METRICS[SCAN[2]]} AS count FROM counts
WHERE time_range = '{SCAN[0]}' AND dimension = '{SCAN[1]}' AND {answers.COUNT_METRICS[SCAN[2]]} > 0
""")


def _shares(spark, tables_dir, dimension, metric, time=SHARE_TIME):
    counts = statistics.count_table(_counted_events(spark, tables_dir), AS_OF, MODE)
    return answers.count_shares(counts, time, dimension, metric)


def _shares_sql(dimension, metric, time=SHARE_TIME):
    return _stat_sql(answers.SQL_SHARES.format(m=answers.COUNT_METRICS[metric], time=time, dimension=dimension))


def created_shares_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's percentage of the trailing week's page creations."""
    return _shares(spark, tables_dir, "per-language", "countPagesCreated")


CREATED_SHARES_PER_LANGUAGE_SQL = _shares_sql("per-language", "countPagesCreated")


def created_shares_per_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bots' and humans' percentage of the trailing week's page creations."""
    return _shares(spark, tables_dir, "per-userType", "countPagesCreated")


CREATED_SHARES_PER_USER_TYPE_SQL = _shares_sql("per-userType", "countPagesCreated")


def modified_shares_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's percentage of the trailing week's page modifications."""
    return _shares(spark, tables_dir, "per-language", "countPagesModified")


MODIFIED_SHARES_PER_LANGUAGE_SQL = _shares_sql("per-language", "countPagesModified")


def modified_shares_per_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bots' and humans' percentage of the trailing week's page modifications."""
    return _shares(spark, tables_dir, "per-userType", "countPagesModified")


MODIFIED_SHARES_PER_USER_TYPE_SQL = _shares_sql("per-userType", "countPagesModified")


def _board_sql(table, dimension, key, k=5, time=BOARD_TIME):
    if table == "users":
        cols = "user_name, is_bot, num_commits"
        order = "num_commits DESC, user_name ASC"
        src = "user_tallies"
    else:
        cols = "page_title, num_modifications"
        order = "num_modifications DESC, page_title ASC NULLS LAST"
        src = "page_tallies"
    return _stat_sql(f"""
SELECT time_range, dim_key, rank::INTEGER AS rank, {cols} FROM (
  SELECT *, row_number() OVER (ORDER BY {order}) AS rank FROM {src}
  WHERE time_range = '{time}' AND dimension = '{dimension}' AND dim_key = '{key}') WHERE rank <= {k}
""")


def top_users_for_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most active users of English in the trailing month."""
    return answers.top_users_for(user_tallies(spark, tables_dir), BOARD_TIME, "per-language", LANGUAGE_KEY)


TOP_USERS_FOR_LANGUAGE_SQL = _board_sql("users", "per-language", LANGUAGE_KEY)


def top_users_for_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most active bot users in the trailing month."""
    return answers.top_users_for(user_tallies(spark, tables_dir), BOARD_TIME, "per-userType", USER_TYPE_KEY)


TOP_USERS_FOR_USER_TYPE_SQL = _board_sql("users", "per-userType", USER_TYPE_KEY)


def top_pages_for_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most active pages of English in the trailing month."""
    return answers.top_pages_for(page_tallies(spark, tables_dir), BOARD_TIME, "per-language", LANGUAGE_KEY)


TOP_PAGES_FOR_LANGUAGE_SQL = _board_sql("pages", "per-language", LANGUAGE_KEY)


def top_pages_for_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most active pages edited by bots in the trailing month."""
    return answers.top_pages_for(page_tallies(spark, tables_dir), BOARD_TIME, "per-userType", USER_TYPE_KEY)


TOP_PAGES_FOR_USER_TYPE_SQL = _board_sql("pages", "per-userType", USER_TYPE_KEY)

# ---------------------------------------------------------------- feeds


FEED_EVENT_SELECT = ("event_seq, feed, event_time, change_type, lang, user_name, is_bot, page_title, "
                     "is_revert, revert_details")
EVENT_SELECT = ("event_seq, event_time, change_type, lang, user_name, is_bot, page_title, "
                "is_revert, revert_details")
CAP_N = 1000


def _frames(spark, tables_dir):
    return read_feed_frames(spark, table_path(tables_dir, "feed_frames"))


def _languages(spark, tables_dir):
    return read_languages(spark, table_path(tables_dir, "languages"))


def _frame_sql(select: str) -> str:
    return "WITH " + _feeds.FRAMES_SQL + select


def message_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames that carry an event message with data."""
    return _feeds.message_frames(_frames(spark, tables_dir))


MESSAGE_FRAMES_SQL = _frame_sql("SELECT event_seq, feed, event, id, data, received_at FROM kept")


def frame_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message frames that cannot become events, with the first failing check; the frames are stored whole beside it."""
    folder = storage.new_folder(spark, "frame-rejects")
    _feeds.quarantined_frames(_feeds.classify_frames(_frames(spark, tables_dir))).write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine").select("event_seq", "feed", "reason")


FRAME_REJECTS_SQL = _frame_sql("SELECT event_seq, feed, reason FROM fclassified WHERE reason IS NOT NULL")


def normalize_recent_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid recent-change frames as typed events."""
    return _feeds.normalize_recent_changes(_frames(spark, tables_dir), _languages(spark, tables_dir))


NORMALIZE_RECENT_CHANGES_SQL = _frame_sql(f"SELECT {EVENT_SELECT} FROM fevents WHERE feed = 'recentchange'")


def normalize_page_creates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid page-create frames as typed events, with revert defaults and no change type."""
    return _feeds.normalize_page_creates(_frames(spark, tables_dir), _languages(spark, tables_dir))


NORMALIZE_PAGE_CREATES_SQL = _frame_sql(f"SELECT {EVENT_SELECT} FROM fevents WHERE feed = 'page-create'")


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both normalized feeds as one event set, duplicates kept."""
    frames, langs = _frames(spark, tables_dir), _languages(spark, tables_dir)
    return _feeds.union_feeds(_feeds.normalize_recent_changes(frames, langs),
                              _feeds.normalize_page_creates(frames, langs))


UNION_FEEDS_SQL = _frame_sql(f"SELECT {FEED_EVENT_SELECT} FROM fevents")


def _hosts(spark, tables_dir):
    return _feeds.classify_frames(_frames(spark, tables_dir)).where(F.col("has_uri")).select("event_seq", "host")


def language_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each frame's language from the first label of its URI host."""
    return with_language_by_label(_hosts(spark, tables_dir), _languages(spark, tables_dir))


LANGUAGE_BY_LABEL_SQL = _frame_sql("""
SELECT c.event_seq, c.host, coalesce(l.name, 'English') AS lang
FROM fclassified c LEFT JOIN languages l ON l.code = split_part(c.host, '.', 1) WHERE c.has_uri
""")


def language_by_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each frame's language by the original producer's first-code-anywhere rule."""
    return with_language_by_substring(_hosts(spark, tables_dir), _languages(spark, tables_dir))


LANGUAGE_BY_SUBSTRING_SQL = _frame_sql("""
SELECT c.event_seq, c.host,
       coalesce((SELECT l.name FROM languages l WHERE contains(c.host, l.code) ORDER BY l.priority LIMIT 1),
                'English') AS lang
FROM fclassified c WHERE c.has_uri
""")


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest job (quarantine, events table, gzip log); return the accepted events."""
    out = run_feed_ingest(spark, _frames(spark, tables_dir), _languages(spark, tables_dir),
                          storage.new_folder(spark, "feed-ingest"))
    return out["events"]


FEED_INGEST_SQL = UNION_FEEDS_SQL


def cap_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 1000 valid events of each feed in landing order."""
    return _feeds.cap_per_feed(_feeds.feed_ingest_events(_frames(spark, tables_dir), _languages(spark, tables_dir)),
                               CAP_N)


CAP_PER_FEED_SQL = _frame_sql(f"""
SELECT {FEED_EVENT_SELECT} FROM fevents
QUALIFY row_number() OVER (PARTITION BY feed ORDER BY event_seq) <= {CAP_N}
""")


def _feed_events_with_host(spark, tables_dir):
    return _feeds.valid_feed_events(_feeds.classify_frames(_frames(spark, tables_dir)),
                                    _languages(spark, tables_dir), keep_host=True)


_PAIRS_SQL = """
, pc AS (SELECT * FROM fevents WHERE feed = 'page-create'),
rc AS (SELECT * FROM fevents WHERE feed = 'recentchange' AND change_type = 'new'),
pairs AS (
  SELECT pc.event_seq AS pc_seq, rc.event_seq AS rc_seq, pc.host, pc.page_title, pc.event_time
  FROM pc JOIN rc ON pc.host = rc.host AND pc.user_name = rc.user_name AND pc.event_time = rc.event_time
   AND pc.page_title = replace(rc.page_title, ' ', '_'))
"""


def cross_feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page creation seen on both feeds, paired with its counterpart."""
    return _feeds.cross_feed_duplicates(_feed_events_with_host(spark, tables_dir))


CROSS_FEED_DUPLICATES_SQL = _frame_sql(_PAIRS_SQL + "SELECT * FROM pairs")


def creations_missing_from_recent_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page creations on the page-create feed with no matching recent-change creation."""
    return _feeds.creations_missing_from_recent_changes(_feed_events_with_host(spark, tables_dir))


CREATIONS_MISSING_FROM_RECENT_CHANGES_SQL = _frame_sql(_PAIRS_SQL + """
SELECT event_seq, host, page_title, user_name, event_time FROM pc
WHERE event_seq NOT IN (SELECT pc_seq FROM pairs)
""")

# ---------------------------------------------------------------- activity analytics

ROLLUP_TIME = "week"
SERIES_START, SERIES_END = "2026-10-02T00:00:00Z", "2026-11-01T00:00:00Z"


def _all_events(spark, tables_dir, keep_log_columns=False, columns=None):
    return log.decode_events(_records(spark, tables_dir), keep_log_columns=keep_log_columns, columns=columns)


def _ev_sql(select: str) -> str:
    return "WITH " + log.DECODED_EVENTS_SQL + select


def _ranged_sql(select: str, as_of=AS_OF, mode=MODE) -> str:
    return _stat_sql(select, as_of, mode)


def distinct_editors_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, distinct editors and distinct bot editors per range and language."""
    return activity.distinct_editors_per_language(_windowed_events(spark, tables_dir, columns=BY_USER), AS_OF, MODE)


DISTINCT_EDITORS_PER_LANGUAGE_SQL = _ranged_sql("""
SELECT time_range, lang, count(*)::BIGINT AS events, count(DISTINCT user_name)::BIGINT AS editors,
       count(DISTINCT user_name) FILTER (WHERE is_bot)::BIGINT AS bot_editors
FROM ranged WHERE lang IS NOT NULL GROUP BY time_range, lang
""")


def approx_distinct_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct editors per range and language, from mergeable sketches."""
    return activity.approx_distinct_editors(_windowed_events(spark, tables_dir, columns=BY_USER), AS_OF, MODE)


def approx_heavy_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages drawing at least one percent of a range's events, from sketches of the most frequent titles."""
    return activity.heavy_pages(_windowed_events(spark, tables_dir, columns=["event_time", "page_title"]), AS_OF, MODE, 0.01)


def edits_per_user_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of events per user, per language, over the trailing month."""
    return activity.edits_per_user_quantiles(_windowed_events(spark, tables_dir, AS_OF, "trailing"), AS_OF)


def language_user_type_cross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, creations and modifications per range, language and bot flag."""
    return activity.language_user_type_cross(_windowed_events(spark, tables_dir, columns=COUNTED), AS_OF, MODE)


LANGUAGE_USER_TYPE_CROSS_SQL = _ranged_sql("""
SELECT time_range, lang, is_bot, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE change_type = 'new')::BIGINT AS pages_created,
       count(*) FILTER (WHERE change_type = 'edit')::BIGINT AS pages_modified
FROM ranged WHERE lang IS NOT NULL GROUP BY time_range, lang, is_bot
""")


def activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts for the trailing week rolled up from language, user type and change type to a total."""
    return activity.activity_rollup(_windowed_events(spark, tables_dir), ROLLUP_TIME, AS_OF, MODE)


ACTIVITY_ROLLUP_SQL = _ev_sql(f"""
, r AS (SELECT * FROM events WHERE {sql_in_range(ROLLUP_TIME, AS_OF, MODE)})
SELECT (CASE grouping(lang, is_bot, change_type) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END)::INTEGER
         AS level, lang, is_bot, change_type, count(*)::BIGINT AS events
FROM r GROUP BY ROLLUP (lang, is_bot, change_type)
""")


def revert_rate_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of page-create events that are reverts, per language, over the whole log."""
    return activity.revert_rate_per_language(_all_events(spark, tables_dir, columns=["lang", "is_revert"]))


REVERT_RATE_PER_LANGUAGE_SQL = _ev_sql("""
SELECT lang, count(*)::BIGINT AS creates, count(*) FILTER (WHERE is_revert)::BIGINT AS reverts,
       (count(*) FILTER (WHERE is_revert))::DOUBLE / count(*)::DOUBLE AS rate
FROM events WHERE is_revert IS NOT NULL AND lang IS NOT NULL GROUP BY lang
""")


def weekly_share_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in each language's share of creations between the trailing week and the week before."""
    return activity.weekly_share_change(_all_events(spark, tables_dir, columns=COUNTED), AS_OF)


_PREV_AS_OF = "2026-10-25T00:00:00Z"
WEEKLY_SHARE_CHANGE_SQL = _ev_sql(f"""
, c AS (SELECT lang, {sql_in_range('week', AS_OF, 'trailing')} AS now,
               {sql_in_range('week', _PREV_AS_OF, 'trailing')} AS prev
        FROM events WHERE change_type = 'new'),
t AS (SELECT count(*) FILTER (WHERE now) AS tn, count(*) FILTER (WHERE prev) AS tp FROM c),
l AS (SELECT lang, count(*) FILTER (WHERE now) AS n, count(*) FILTER (WHERE prev) AS p
      FROM c WHERE lang IS NOT NULL AND (now OR prev) GROUP BY lang)
SELECT lang, pct_now, pct_prev, pct_now - pct_prev AS change FROM (
  SELECT lang, CASE WHEN tn > 0 THEN n::DOUBLE * 100.0 / tn::DOUBLE ELSE 0.0 END AS pct_now,
               CASE WHEN tp > 0 THEN p::DOUBLE * 100.0 / tp::DOUBLE ELSE 0.0 END AS pct_prev
  FROM l, t)
""")


def user_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: first and last activity, events, language wikis and latest bot flag."""
    return activity.user_first_last_seen(_all_events(spark, tables_dir, columns=BY_USER))


USER_FIRST_LAST_SEEN_SQL = _ev_sql("""
SELECT user_name, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*)::BIGINT AS events,
       count(DISTINCT lang)::BIGINT AS languages, arg_max(is_bot, event_seq) AS last_is_bot
FROM events GROUP BY user_name
""")


def creation_to_first_edit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from each page creation to the first edit of the same page and language within a week."""
    return activity.creation_to_first_edit(_all_events(spark, tables_dir, columns=["event_time", "change_type", "lang", "page_title"]))


CREATION_TO_FIRST_EDIT_SQL = _ev_sql("""
, cr AS (SELECT * FROM events WHERE change_type = 'new' AND lang IS NOT NULL AND page_title IS NOT NULL),
ed AS (SELECT lang, page_title, event_time FROM events WHERE change_type = 'edit'),
m AS (SELECT cr.event_seq, min(ed.event_time) AS first_edit_at FROM cr JOIN ed
        ON ed.lang = cr.lang AND ed.page_title = cr.page_title
       AND ed.event_time > cr.event_time AND ed.event_time <= cr.event_time + INTERVAL 7 DAY
      GROUP BY cr.event_seq)
SELECT cr.event_seq, cr.lang, cr.page_title, cr.event_time AS created_at, m.first_edit_at,
       (epoch_us(m.first_edit_at) - epoch_us(cr.event_time))::DOUBLE / 60000000.0 AS minutes
FROM cr LEFT JOIN m USING (event_seq)
""")


def late_event_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late events reach the log, per UTC hour of arrival."""
    return activity.late_event_lag(_all_events(spark, tables_dir, keep_log_columns=True))


LATE_EVENT_LAG_SQL = _ev_sql("""
, l AS (SELECT date_trunc('hour', log_time) AS hour_start,
               epoch_us(log_time) - epoch_us(event_time) AS lag FROM events)
SELECT hour_start, count(*)::BIGINT AS events, count(*) FILTER (WHERE lag > 3600000000)::BIGINT AS late_1h,
       count(*) FILTER (WHERE lag > 86400000000)::BIGINT AS late_1d, count(*) FILTER (WHERE lag < 0)::BIGINT AS ahead,
       max(lag)::DOUBLE / 1000000.0 AS max_lag_s
FROM l GROUP BY hour_start
""")


def trailing_day_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-day creations and modifications per language for each daily anchor of the span."""
    return activity.trailing_day_series(_all_events(spark, tables_dir, columns=COUNTED), SERIES_START, SERIES_END)


TRAILING_DAY_SERIES_SQL = _ev_sql("""
, anchors AS (SELECT unnest(generate_series(TIMESTAMP '2026-10-02 00:00:00', TIMESTAMP '2026-11-01 00:00:00',
                                             INTERVAL 1 DAY)) AS anchor)
SELECT a.anchor, e.lang,
       count(*) FILTER (WHERE e.change_type = 'new')::BIGINT AS pages_created,
       count(*) FILTER (WHERE e.change_type = 'edit')::BIGINT AS pages_modified
FROM anchors a JOIN events e ON e.event_time > a.anchor - INTERVAL 24 HOUR AND e.event_time <= a.anchor
WHERE e.lang IS NOT NULL AND e.change_type IN ('new', 'edit')
GROUP BY a.anchor, e.lang
""")


def page_edit_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-hours whose activity jumps far above the page's level of the previous day."""
    return activity.page_edit_bursts(_all_events(spark, tables_dir))


PAGE_EDIT_BURSTS_SQL = _ev_sql("""
, h AS (SELECT page_title, date_trunc('hour', event_time) AS hour_start, count(*) AS events
        FROM events WHERE page_title IS NOT NULL GROUP BY ALL),
b AS (SELECT h.*, coalesce((SELECT sum(p.events) FROM h p WHERE p.page_title = h.page_title
          AND p.hour_start >= h.hour_start - INTERVAL 24 HOUR AND p.hour_start < h.hour_start), 0)::DOUBLE / 24.0
          AS baseline FROM h)
SELECT page_title, hour_start, events::BIGINT AS events, baseline FROM b
WHERE events >= 10 AND events >= 5 * baseline
""")


def editor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's activity sessions, split by gaps of more than 30 minutes, over the log read as a stream.

    The stream appends decoded events once each to a folder; sessions are
    computed from that folder, so they depend only on the events received.
    """
    folder = storage.new_folder(spark, "session-events")
    decode_to_folder(_log_stream(spark, tables_dir), folder)
    return activity.editor_sessions(read_decoded_events(spark, folder))


EDITOR_SESSIONS_SQL = _ev_sql("""
, g AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time, event_seq) IS NULL
                         OR event_time - lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time, event_seq)
                            > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session FROM events),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_name ORDER BY event_time, event_seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_name, min(event_time) AS session_start, max(event_time) AS session_last, count(*)::BIGINT AS events,
       count(DISTINCT page_title)::BIGINT AS pages, count(*) FILTER (WHERE is_bot)::BIGINT AS bot_events
FROM s GROUP BY user_name, sid
""")


def log_partition_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays, offset gaps and time disorder per partition of the landed log."""
    return activity.log_partition_health(_records(spark, tables_dir))


LOG_PARTITION_HEALTH_SQL = """
WITH recs AS (SELECT DISTINCT log_partition, log_offset, log_time FROM event_log),
o AS (SELECT *, log_time < lag(log_time) OVER (PARTITION BY log_partition ORDER BY log_offset) AS ooo FROM recs),
r AS (SELECT log_partition, count(*) AS rows FROM event_log GROUP BY log_partition)
SELECT o.log_partition, r.rows::BIGINT AS rows, count(*)::BIGINT AS records, (r.rows - count(*))::BIGINT AS replayed,
       min(log_offset) AS min_offset, max(log_offset) AS max_offset,
       (max(log_offset) - min(log_offset) + 1 - count(*))::BIGINT AS gaps,
       timezone('UTC', min(log_time)) AS first_log_time, timezone('UTC', max(log_time)) AS last_log_time,
       count(*) FILTER (WHERE ooo)::BIGINT AS out_of_order
FROM o JOIN r USING (log_partition) GROUP BY o.log_partition, r.rows
"""

# ---------------------------------------------------------------- documents, encoders and the log


def encode_wire_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events encoded back into wire JSON payloads."""
    return sinks.encode_wire_events(_all_events(spark, tables_dir))


def encode_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and page tallies as JSON documents with UpperCamelCase names."""
    ev = _windowed_events(spark, tables_dir)
    return sinks.encode_tallies(statistics.user_tally_table(ev, AS_OF, MODE),
                                statistics.page_tally_table(ev, AS_OF, MODE))


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the encoded events to a fresh gzip log folder and read the folder back."""
    folder = storage.new_folder(spark, "published-log")
    sinks.publish_payloads(sinks.encode_wire_events(_all_events(spark, tables_dir)), folder)
    return sinks.read_published(spark, folder)


def share_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every percentage answer as one JSON object of key to share."""
    return documents.share_documents(statistics.count_table(_counted_events(spark, tables_dir), AS_OF, MODE))


def leaderboard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leaderboard as one JSON array in rank order."""
    ev = _windowed_events(spark, tables_dir)
    return documents.leaderboard_documents(ranking.top_users(statistics.user_tally_table(ev, AS_OF, MODE)),
                                           ranking.top_pages(statistics.page_tally_table(ev, AS_OF, MODE)))


# ---------------------------------------------------------------- accounting


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record and frame by outcome: accepted, dropped, duplicate or a reject reason."""
    return accounting.reject_summary(_records(spark, tables_dir), _frames(spark, tables_dir),
                                     _languages(spark, tables_dir))


REJECT_SUMMARY_SQL = "WITH " + log.DECODED_EVENTS_SQL + ", " + _feeds.FRAMES_SQL + """
SELECT 'event_log' AS source, coalesce(reason, 'accepted') AS outcome, count(*)::BIGINT AS records
FROM classified GROUP BY ALL
UNION ALL
SELECT 'event_log', 'duplicate', ((SELECT count(*) FROM event_log) - (SELECT count(*) FROM records))::BIGINT
WHERE (SELECT count(*) FROM event_log) > (SELECT count(*) FROM records)
UNION ALL
SELECT feed, 'dropped', count(*)::BIGINT FROM feed_frames
WHERE NOT (event = 'message' AND length(data) > 1) OR event IS NULL OR data IS NULL GROUP BY feed
UNION ALL
SELECT feed, coalesce(reason, 'accepted'), count(*)::BIGINT FROM fclassified GROUP BY ALL
"""


def api_request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged requests that cannot be answered, with the first reason."""
    return requests.request_rejects(read_api_requests(spark, table_path(tables_dir, "api_requests")))


_REQUESTS_SQL = r"""
WITH reqs AS (SELECT DISTINCT * FROM api_requests),
c AS (SELECT *, list_filter(string_split(regexp_replace(regexp_replace(path, '\?.*$', ''), '/$', ''), '/'),
                            lambda x: x <> '') AS s FROM reqs),
p AS (SELECT request_id, timezone('UTC', requested_at) AS requested_at, client,
             CASE WHEN path IS NOT NULL THEN '/' || array_to_string(s, '/') END AS path,
             len(s) AS n, s[2] AS time, s[3] AS filter,
             CASE WHEN len(s) = 4 THEN s[4] WHEN len(s) = 5 THEN s[5] END AS metric,
             CASE WHEN len(s) = 5 THEN url_decode(replace(s[4], '+', ' ')) END AS key,
             CASE WHEN path IS NULL THEN 'null_path'
                  WHEN coalesce(s[1], '') <> 'api.wikiStats' THEN 'bad_prefix'
                  WHEN len(s) NOT IN (4, 5) THEN 'bad_shape'
                  WHEN s[2] NOT IN ('hour', 'day', 'week', 'month') THEN 'bad_time'
                  WHEN s[3] NOT IN ('per-language', 'per-userType') THEN 'bad_filter'
                  WHEN NOT ((len(s) = 4 AND s[4] IN ('countPagesCreated', 'countPagesModified'))
                         OR (len(s) = 5 AND s[5] IN ('mostActiveUsers', 'mostActivePages'))) THEN 'bad_metric'
             END AS reason
      FROM c)
"""

API_REQUEST_REJECTS_SQL = _REQUESTS_SQL + "SELECT request_id, path, reason FROM p WHERE reason IS NOT NULL"


def api_route_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each valid route was requested, by how many clients, and when."""
    return requests.route_usage(read_api_requests(spark, table_path(tables_dir, "api_requests")))


API_ROUTE_USAGE_SQL = _REQUESTS_SQL + """
SELECT time, filter, metric, count(DISTINCT request_id)::BIGINT AS requests, count(DISTINCT client)::BIGINT AS clients,
       count(DISTINCT key)::BIGINT AS keys, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM p WHERE reason IS NULL GROUP BY time, filter, metric
"""


def api_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request answered from the stored statistics for the anchor.

    Rejected requests go to a table of their own in the working folder, with the reason.
    """
    tables = stored_statistics(spark, tables_dir)
    rejects = requests.request_rejects(read_api_requests(spark, table_path(tables_dir, "api_requests")))
    rejects.write.parquet(f"{storage.new_folder(spark, 'request-answers')}/rejects")
    users = tables["users"].select(*statistics.USER_COLUMNS)
    pages = tables["pages"].select(*statistics.PAGE_COLUMNS)
    return requests.answer_requests(read_api_requests(spark, table_path(tables_dir, "api_requests")),
                                    stored_counts(tables), ranking.top_users(users), ranking.top_pages(pages))


_REQUEST_CTES = _REQUESTS_SQL.replace("WITH reqs AS", ", reqs AS", 1)

API_REQUEST_ANSWERS_SQL = _stat_sql(_REQUEST_CTES + """
, shares AS (
  SELECT c.time_range AS time, c.dimension AS filter, m.metric,
         map_from_entries(list(struct_pack(k := c.dim_key,
           v := CASE m.metric WHEN 'countPagesCreated' THEN c.pages_created ELSE c.pages_modified END::DOUBLE * 100.0
                / CASE m.metric WHEN 'countPagesCreated' THEN t.pages_created ELSE t.pages_modified END::DOUBLE)))
           AS shares
  FROM counts c JOIN counts t ON t.time_range = c.time_range AND t.dimension = 'all'
  CROSS JOIN (VALUES ('countPagesCreated'), ('countPagesModified')) m(metric)
  WHERE c.dimension <> 'all'
    AND CASE m.metric WHEN 'countPagesCreated' THEN c.pages_created ELSE c.pages_modified END > 0
    AND CASE m.metric WHEN 'countPagesCreated' THEN t.pages_created ELSE t.pages_modified END > 0
  GROUP BY c.time_range, c.dimension, m.metric),
ub AS (SELECT time_range, dimension, dim_key, user_name AS name, num_commits AS score, is_bot,
              row_number() OVER (PARTITION BY time_range, dimension, dim_key
                                 ORDER BY num_commits DESC, user_name ASC) AS rank FROM user_tallies),
pb AS (SELECT time_range, dimension, dim_key, page_title AS name, num_modifications AS score, NULL::BOOLEAN AS is_bot,
              row_number() OVER (PARTITION BY time_range, dimension, dim_key
                                 ORDER BY num_modifications DESC, page_title ASC NULLS LAST) AS rank FROM page_tallies),
boards AS (
  SELECT time_range AS time, dimension AS filter, dim_key AS key, 'mostActiveUsers' AS metric,
         list(struct_pack(rank := rank::INTEGER, name := name, score := score, is_bot := is_bot) ORDER BY rank)
           AS board
  FROM ub WHERE rank <= 5 GROUP BY ALL
  UNION ALL
  SELECT time_range, dimension, dim_key, 'mostActivePages',
         list(struct_pack(rank := rank::INTEGER, name := name, score := score, is_bot := is_bot) ORDER BY rank)
  FROM pb WHERE rank <= 5 GROUP BY ALL)
SELECT p.request_id,
       (CASE WHEN p.reason IS NOT NULL THEN 400
             WHEN p.metric IN ('countPagesCreated', 'countPagesModified') THEN 200
             WHEN b.board IS NOT NULL THEN 200 ELSE 404 END)::INTEGER AS status,
       CASE WHEN p.reason IS NULL AND p.metric IN ('countPagesCreated', 'countPagesModified')
            THEN coalesce(s.shares, map_from_entries([]::STRUCT(k VARCHAR, v DOUBLE)[])) END AS shares,
       CASE WHEN p.reason IS NULL AND p.metric NOT IN ('countPagesCreated', 'countPagesModified')
            THEN b.board END AS board
FROM p LEFT JOIN shares s ON s.time = p.time AND s.filter = p.filter AND s.metric = p.metric
LEFT JOIN boards b ON b.time = p.time AND b.filter = p.filter AND b.metric = p.metric AND b.key = p.key
""")


def frames_to_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: frames to events (quarantine, gzip log), then all statistics stored; the counts table."""
    out = run_feed_ingest(spark, _frames(spark, tables_dir), _languages(spark, tables_dir),
                          storage.new_folder(spark, "frames-ingest"))
    tables = publish_statistics(spark, out["events"], _store_root(spark, tables_dir) + "-frames", AS_OF, MODE)
    return stored_counts(tables)


FRAMES_TO_STATISTICS_SQL = "WITH " + _feeds.FRAMES_SQL + ", events AS (SELECT * FROM fevents)" + \
    statistics.sql_statistics_ctes(AS_OF, MODE) + "SELECT * FROM counts"

# ---------------------------------------------------------------- streaming


def _log_stream(spark, tables_dir):
    # A file stream needs a folder or a glob; the bracket matches the table's single file.
    return read_event_log(spark, os.path.join(tables_dir, "event_log[.]parquet"), streaming=True)


def _stream_stats(spark, tables_dir, parts) -> StatisticsStream:
    job = StatisticsStream(spark, storage.new_folder(spark, "statistics-stream"), AS_OF, MODE)
    job.run(_log_stream(spark, tables_dir), parts)
    return job


def running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation and modification counts kept current from the log read as a stream; the final snapshot."""
    return _stream_stats(spark, tables_dir, ("counts",)).counts()


RUNNING_COUNTS_SQL = STATISTICS_BUILD_SQL


def running_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full user tallies kept current from the stream, ranked on read: the top five per group."""
    return _stream_stats(spark, tables_dir, ("users",)).leaderboard("users", 5)


RUNNING_LEADERBOARDS_SQL = _stat_sql("""
SELECT time_range, dimension, dim_key, rank::INTEGER AS rank, user_name AS entity, is_bot, num_commits AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY time_range, dimension, dim_key
                               ORDER BY num_commits DESC, user_name ASC) AS rank
  FROM user_tallies) WHERE rank <= 5
""")


def statistics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 48 results kept current from the stream, with quarantine; the final counts snapshot."""
    return _stream_stats(spark, tables_dir, ("counts", "users", "pages")).counts()


STATISTICS_STREAM_SQL = STATISTICS_BUILD_SQL


def statistics_live_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute activity buckets per group, kept from the stream without a fixed anchor."""
    folder = storage.new_folder(spark, "live-buckets")
    run_live_buckets(spark, _log_stream(spark, tables_dir), folder, parts=("counts",))
    return read_live_buckets(spark, folder, "counts").select(
        "bucket_end", "dimension", "dim_key", "events", "pages_created", "pages_modified", "max_event_seq")


STATISTICS_LIVE_BUCKETS_SQL = "WITH " + log.DECODED_EVENTS_SQL + """
, b AS (SELECT *, to_timestamp(ceil(epoch_us(event_time) / 60000000.0) * 60) AS be FROM events),
g AS (SELECT *, 'all' AS dimension, '' AS dim_key FROM b
      UNION ALL SELECT *, 'per-language', lang FROM b WHERE lang IS NOT NULL
      UNION ALL SELECT *, 'per-userType', CASE WHEN is_bot THEN 'true' ELSE 'false' END FROM b)
SELECT timezone('UTC', be) AS bucket_end, dimension, dim_key, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE change_type = 'new')::BIGINT AS pages_created,
       count(*) FILTER (WHERE change_type = 'edit')::BIGINT AS pages_modified, max(event_seq) AS max_event_seq
FROM g GROUP BY ALL
"""


def hourly_activity_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, creations and edits per language in hourly event-time windows, from the stream."""
    folder = storage.new_folder(spark, "hourly-windows")
    run_window_counts(_log_stream(spark, tables_dir), folder, "hourly")
    return read_latest(spark, folder, ["window_start", "lang"]).select(
        "window_start", "lang", "events", "pages_created", "pages_modified")


HOURLY_ACTIVITY_WINDOWS_SQL = "WITH " + log.DECODED_EVENTS_SQL + """
SELECT date_trunc('hour', event_time) AS window_start, lang, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE change_type = 'new')::BIGINT AS pages_created,
       count(*) FILTER (WHERE change_type = 'edit')::BIGINT AS pages_modified
FROM events WHERE lang IS NOT NULL GROUP BY ALL
"""


def sliding_activity_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot and human activity in one-hour windows sliding every ten minutes, from the stream."""
    folder = storage.new_folder(spark, "sliding-windows")
    run_window_counts(_log_stream(spark, tables_dir), folder, "sliding")
    return read_latest(spark, folder, ["window_start", "is_bot"]).select(
        "window_start", "is_bot", "events", "pages_created", "pages_modified")


SLIDING_ACTIVITY_WINDOWS_SQL = "WITH " + log.DECODED_EVENTS_SQL + """
, s AS (SELECT e.*, unnest(generate_series(0, 5)) AS k,
               time_bucket(INTERVAL 10 MINUTE, e.event_time) AS b FROM events e)
SELECT b - k * INTERVAL 10 MINUTE AS window_start, is_bot, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE change_type = 'new')::BIGINT AS pages_created,
       count(*) FILTER (WHERE change_type = 'edit')::BIGINT AS pages_modified
FROM s GROUP BY ALL
"""


def watermarked_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly creations and edits per language, final once the watermark closes each hour."""
    folder = storage.new_folder(spark, "watermarked-hourly")
    watermarked_hourly_counts_job(_log_stream(spark, tables_dir), folder)
    return spark.read.parquet(f"{folder}/out")


def feed_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames read as a stream into events, quarantine and a gzip log, each exactly once; the events."""
    folder = storage.new_folder(spark, "feed-ingest-stream")
    frames = read_feed_frames(spark, os.path.join(tables_dir, "feed_frames[.]parquet"), streaming=True)
    run_feed_ingest_stream(spark, frames, _languages(spark, tables_dir), folder)
    return read_stream_events(spark, folder)


FEED_INGEST_STREAM_SQL = UNION_FEEDS_SQL


def statistics_snapshot_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots of the log's first half per partition, then the rest merged in; the merged counts."""
    records = _records(spark, tables_dir)
    bounds = records.groupBy("log_partition").agg(
        ((F.min("log_offset") + F.max("log_offset")) / 2).cast("long").alias("_cut"))
    cut = records.join(bounds, "log_partition")
    store = SnapshotStore(spark, storage.new_folder(spark, "snapshot-merge"))
    publish_base(spark, store, cut.where(F.col("log_offset") < F.col("_cut")).drop("_cut"), AS_OF, MODE)
    merged = merge_slice(spark, store, cut.where(F.col("log_offset") >= F.col("_cut")).drop("_cut"), AS_OF, MODE)
    return merged["counts"].select(*statistics.COUNT_COLUMNS)


STATISTICS_SNAPSHOT_MERGE_SQL = STATISTICS_BUILD_SQL


def editor_page_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages grouped into communities connected by shared human editors."""
    return components.connected_pages(spark, components.editor_page_edges(_all_events(spark, tables_dir)))


def bot_account_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot probability per active user from activity alone, with a stored model and held-out AUC."""
    scores, _ = bot_classifier.train_and_score(bot_classifier.user_features(_all_events(spark, tables_dir)))
    return scores


def redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log stream without records landed twice or retried within ten minutes."""
    folder = storage.new_folder(spark, "redelivery-dedup")
    run_redelivery(_log_stream(spark, tables_dir), folder)
    return read_kept(spark, folder)


def live_bucket_trailing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing counts for the anchor answered from per-minute stream buckets, for all four ranges.

    The bucket store has no anchor of its own; any whole-minute anchor and range
    is answered on read by summing buckets, and equals the counts that a batch
    build for that anchor returns.
    """
    folder = storage.new_folder(spark, "live-buckets")
    run_live_buckets(spark, _log_stream(spark, tables_dir), folder, parts=("counts",))
    buckets = read_live_buckets(spark, folder, "counts")
    return trailing_counts_from_buckets(buckets, AS_OF)


LIVE_BUCKET_TRAILING_COUNTS_SQL = STATISTICS_BUILD_SQL


def bot_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each language's activity bots send at each UTC hour of the day, over the whole log."""
    return activity.bot_share_by_hour(_all_events(spark, tables_dir, columns=COUNTED))


BOT_SHARE_BY_HOUR_SQL = "WITH " + log.DECODED_EVENTS_SQL + """
SELECT lang, hour(event_time)::INTEGER AS hour_of_day, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE is_bot)::BIGINT AS bot_events,
       (count(*) FILTER (WHERE is_bot))::DOUBLE / count(*)::DOUBLE AS bot_share
FROM events WHERE lang IS NOT NULL GROUP BY ALL
"""


def live_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboards for several anchors, answered on read from per-minute tallies kept by the stream."""
    folder = storage.new_folder(spark, "live-boards")
    run_live_buckets(spark, _log_stream(spark, tables_dir), folder, parts=("users", "pages"))
    return leaderboards_from_buckets(read_live_buckets(spark, folder, "users"), read_live_buckets(spark, folder, "pages"), BOARD_ANCHORS, 5)


def _boards_at_sql(as_of: str) -> str:
    at = f"TIMESTAMP '{as_of[:19].replace('T', ' ')}' AS as_of"
    return f"""
SELECT * FROM ({_stat_sql(f"""
SELECT {at}, 'users' AS board, time_range, dimension, dim_key, rank, user_name AS entity, is_bot, num_commits AS score
FROM ({ranking.SQL_TOP_USERS.format(k=5)})
UNION ALL
SELECT {at}, 'pages', time_range, dimension, dim_key, rank, page_title, NULL::BOOLEAN, num_modifications
FROM ({ranking.SQL_TOP_PAGES.format(k=5)})""", as_of)})"""


LIVE_LEADERBOARDS_SQL = " UNION ALL ".join(_boards_at_sql(a) for a in BOARD_ANCHORS)

# ---------------------------------------------------------------- growth, retention, forecast, history


def content_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters that each wiki language gained and lost per day."""
    return content.content_growth(_frames(spark, tables_dir), _languages(spark, tables_dir))


CONTENT_GROWTH_SQL = _frame_sql("""
, lengths AS (
  SELECT DISTINCT k.id, k.data, e.event_time::DATE AS day, e.lang,
         json_type(k.d, '$.length.new') AS new_kind, json_type(k.d, '$.length.old') AS old_kind,
         json_extract_string(k.d, '$.length.new') AS new, json_extract_string(k.d, '$.length.old') AS old
  FROM fevents e JOIN fparsed k USING (event_seq) WHERE e.feed = 'recentchange' AND e.change_type IN ('edit', 'new')),
grown AS (
  SELECT day, lang, new::BIGINT - coalesce(old::BIGINT, 0) AS n FROM lengths
  WHERE new_kind IN ('UBIGINT', 'BIGINT') AND coalesce(old_kind, 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL'))
SELECT day, lang, count(*)::BIGINT AS changes, sum(greatest(n, 0))::BIGINT AS added, sum(greatest(-n, 0))::BIGINT AS removed
FROM grown GROUP BY day, lang
""")


def editor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each week's new human editors are active again in later weeks."""
    return retention.editor_retention(log.classify_records(_records(spark, tables_dir)).where("reason IS NULL"))


EDITOR_RETENTION_SQL = _ev_sql("""
, weeks AS (SELECT DISTINCT user_name, date_trunc('week', event_time)::DATE AS week FROM events WHERE NOT is_bot AND user_name <> ''),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY user_name) AS cohort_week FROM weeks),
sizes AS (SELECT cohort_week, count(DISTINCT user_name) AS editors FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no, editors, count(*)::BIGINT AS active, count(*)::DOUBLE / editors AS share
FROM cohorts JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, editors
""")


def hourly_activity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected and actual events of each language in every hour of the log's last day."""
    return forecast.hourly_activity_forecast(_all_events(spark, tables_dir, keep_log_columns=True), FORECAST_CUT)


def event_history_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log as a history of real changes, stored by day, with rejected records in quarantine."""
    return build_event_history(spark, _records(spark, tables_dir), _languages(spark, tables_dir), storage.new_folder(spark, "history"))


# ---------------------------------------------------------------- restated days, replayed requests


def daily_activity_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity per UTC day as first published at midnight and after all late events.

    The log is archived in two slices, before and after FORECAST_CUT, so the
    second one restates the days that its late events belong to.
    """
    folder, records = storage.new_folder(spark, "daily-activity"), _records(spark, tables_dir)
    early = F.coalesce(F.col("log_time") < F.lit(FORECAST_CUT).cast("timestamp"), F.lit(False))
    for part in (early, ~early):
        archive_slice(spark, records.where(part), folder)
    return read_activity(spark, folder)


DAILY_ACTIVITY_RESTATEMENT_SQL = "WITH " + log.DECODED_EVENTS_SQL + f"""
, grouped AS ({sql_dimension_keys("events")})
SELECT event_time::DATE AS day, dimension, dim_key,
       count(*) FILTER (WHERE change_type = 'new' AND log_time < event_time::DATE + 1) AS created_first,
       count(*) FILTER (WHERE change_type = 'new') AS created_final,
       count(*) FILTER (WHERE change_type = 'edit' AND log_time < event_time::DATE + 1) AS modified_first,
       count(*) FILTER (WHERE change_type = 'edit') AS modified_final, max(log_time) AS settled_at
FROM grouped WHERE change_type IN ('new', 'edit') GROUP BY ALL
"""


def request_time_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shares that a live service would have returned to each logged request at its moment."""
    events = _all_events(spark, tables_dir, keep_log_columns=True, columns=COUNTED)
    return replay.request_time_shares(
        read_api_requests(spark, table_path(tables_dir, "api_requests")), events, storage.new_folder(spark, "request-shares"))


REQUEST_TIME_SHARES_SQL = _REQUESTS_SQL + """
, """ + log.DECODED_EVENTS_SQL + """
, asked AS (
  SELECT request_id, requested_at AS t, filter, metric,
         CASE time WHEN 'hour' THEN 1 WHEN 'day' THEN 24 WHEN 'week' THEN 168 ELSE 720 END AS hours
  FROM p WHERE reason IS NULL AND metric IN ('countPagesCreated', 'countPagesModified')),
counted AS (
  SELECT a.request_id, CASE WHEN a.filter = 'per-language' THEN e.lang WHEN e.is_bot THEN 'true' ELSE 'false' END AS dim_key, count(*) AS count
  FROM asked a JOIN events e ON e.log_time <= a.t AND e.event_time <= a.t AND e.event_time > a.t - to_hours(a.hours)
   AND e.change_type = CASE a.metric WHEN 'countPagesCreated' THEN 'new' ELSE 'edit' END
  GROUP BY ALL),
shares AS (SELECT *, count * 100.0::DOUBLE / sum(count) OVER (PARTITION BY request_id) AS pct FROM counted)
SELECT request_id, dim_key, count, pct FROM shares WHERE dim_key IS NOT NULL
"""
