"""Named queries about editors and how they work; each takes (spark, tables_dir) and returns a DataFrame.

tables_dir holds the landed tables as <name>.parquet.  Constants ending in _SQL
state the same result in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikipulse.operators import editing, summaries
from wikipulse.plans.catalog import table_path
from wikipulse.plans.event_history import build_event_history
from wikipulse.sources import storage
from wikipulse.sources.event_log import DECODED_EVENTS_SQL, decode_events
from wikipulse.sources.feeds import FRAMES_SQL
from wikipulse.sources.tables import read_event_log, read_feed_frames, read_languages


def _events(spark: SparkSession, tables_dir: str, columns: list[str], keep_log_columns: bool = False) -> DataFrame:
    return decode_events(read_event_log(spark, table_path(tables_dir, "event_log")), keep_log_columns=keep_log_columns, columns=columns)


def _page_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return editing.page_edits(_events(spark, tables_dir, ["event_time", "change_type", "lang", "user_name", "is_bot", "page_title"]))


def _stored(spark: SparkSession, summary: DataFrame, purpose: str) -> DataFrame:
    """The summary written to a folder of its own and read back, so that questions don't touch the log."""
    folder = storage.new_folder(spark, purpose)
    summary.write.parquet(folder)
    return spark.read.parquet(folder)


def simultaneous_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that several people edit at the same time: how many at once, when, and for how long."""
    return editing.simultaneous_editors(_page_edits(spark, tables_dir))


_EDITS = "WITH " + DECODED_EVENTS_SQL + """
, edits AS (SELECT event_seq, lang, page_title, user_name, event_time AS t FROM events
            WHERE change_type IN ('edit', 'new') AND NOT is_bot AND user_name <> '' AND lang IS NOT NULL AND page_title IS NOT NULL)
"""

_PAGE_EDITS_SQL = _EDITS + "SELECT event_seq, lang, page_title, user_name, epoch_us(t) AS t FROM edits"

SIMULTANEOUS_EDITORS_SQL = _EDITS + """
, stretches AS (
  SELECT lang, page_title, t, least(t + INTERVAL 30 MINUTE,
         coalesce(lead(t) OVER (PARTITION BY lang, page_title, user_name ORDER BY t), t + INTERVAL 30 MINUTE)) AS until
  FROM (SELECT DISTINCT lang, page_title, user_name, t FROM edits)),
steps AS (SELECT lang, page_title, t AS moment, 1 AS step FROM stretches UNION ALL SELECT lang, page_title, until, -1 FROM stretches),
moments AS (SELECT lang, page_title, moment, sum(step) AS step FROM steps GROUP BY ALL),
working AS (SELECT *, sum(step) OVER w AS n, epoch_us(lead(moment) OVER w) - epoch_us(moment) AS lasts FROM moments
            WINDOW w AS (PARTITION BY lang, page_title ORDER BY moment))
SELECT lang, page_title, max(n)::BIGINT AS peak, arg_min(moment, (-n, moment)) AS peak_at, sum(lasts)::DOUBLE / 1000000.0 AS shared_s
FROM working WHERE n >= 2 GROUP BY lang, page_title
"""


def editing_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which page people turn to next after each page, to suggest related pages."""
    return editing.editing_paths(_page_edits(spark, tables_dir))


EDITING_PATHS_SQL = _EDITS + """
, following AS (SELECT *, lead(page_title) OVER w AS to_page, lead(t) OVER w AS next_t FROM edits
                WINDOW w AS (PARTITION BY lang, user_name ORDER BY t, event_seq)),
paths AS (SELECT lang, page_title AS from_page, to_page, count(*)::BIGINT AS moves, count(DISTINCT user_name)::BIGINT AS editors
          FROM following WHERE to_page <> page_title AND next_t <= t + INTERVAL 30 MINUTE GROUP BY ALL)
SELECT *, moves::DOUBLE / sum(moves) OVER (PARTITION BY lang, from_page) AS share FROM paths
"""


def changes_with_editor_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recent change with its editor's bot flag and edit count as known at that time."""
    return editing.changes_with_editor_profile(read_feed_frames(spark, table_path(tables_dir, "feed_frames")))


CHANGES_WITH_EDITOR_PROFILE_SQL = "WITH " + FRAMES_SQL + """
, profiles AS (SELECT e.event_seq, e.event_time, e.user_name, e.is_bot,
                      CASE WHEN json_type(p.d, '$.performer.user_edit_count') IN ('UBIGINT', 'BIGINT')
                           THEN try_cast(json_extract_string(p.d, '$.performer.user_edit_count') AS BIGINT) END AS edits
               FROM fevents e JOIN fparsed p USING (event_seq) WHERE e.feed = 'page-create' AND e.user_name <> ''),
changes AS (SELECT * FROM fevents WHERE feed = 'recentchange'),
latest AS (SELECT c.event_seq, arg_max({'seq': p.event_seq, 'bot': p.is_bot, 'edits': p.edits}, (p.event_time, p.event_seq)) AS k
           FROM changes c JOIN profiles p ON p.user_name = c.user_name AND p.event_time <= c.event_time GROUP BY c.event_seq)
SELECT c.event_seq, c.event_time, c.user_name, c.is_bot, k.seq AS profile_seq, k.bot AS known_is_bot, k.edits AS known_edit_count
FROM changes c LEFT JOIN latest USING (event_seq)
"""


def monthly_wiki_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits, new pages, bots' part and editors of every wiki language and month, from the clean change history."""
    history = build_event_history(spark, read_event_log(spark, table_path(tables_dir, "event_log")),
                                  read_languages(spark, table_path(tables_dir, "languages")), storage.new_folder(spark, "report-history"))
    return editing.monthly_wiki_report(history)


def editor_overlap_between_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people edited on both of any two days, and on only one, from a stored summary of each day."""
    days = summaries.editor_days(_events(spark, tables_dir, ["event_time", "user_name", "is_bot"]))
    return summaries.editor_overlap(_stored(spark, days, "editor-days"))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long 50, 90 and 99% of events took to reach the log, for each day and for all, from stored hourly summaries."""
    hours = _stored(spark, summaries.lag_hours(_events(spark, tables_dir, ["event_time"], keep_log_columns=True)), "lag-hours")
    return summaries.lag_quantiles(hours, summaries.every_day_and_all(hours))
