"""Decoding the change-event log into typed events and quarantined rejects.

Each landed record holds one wire event as UTF-8 JSON with UpperCamelCase
keys.  A record may have landed more than once under the same log_offset;
those copies are identical and count once.  The payload is parsed a single
time into a VARIANT and classified in the same pass: either it yields a typed
event, or it gets the first reject reason that applies.

Copies are removed by log_offset after decoding, on narrow typed rows, and
after any caller filter: because copies are identical, filtering first is
exact and shrinks the only shuffle that decoding needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikipulse.functions import variants as V
from wikipulse.functions.instants import parse_iso_instant
from wikipulse.schemas import EVENT_COLUMNS

# Reject reasons, in the order they are tested.
REJECT_REASONS = ["null_payload", "not_json", "missing_date", "bad_date", "missing_bot", "bad_bot"]


def classify_records(records: DataFrame) -> DataFrame:
    """Every landed row with its typed event fields and a reason (null when valid).

    The payload is parsed once in a projection, and all fields are derived
    from that VARIANT inside a one-row generator.  Predicates that callers put
    on the decoded fields then stay above the generator instead of being
    pushed into the scan with the parse copied into them.  The fields are
    derived by a lambda function, which Spark evaluates outside generated code:
    inside it, so many lookups took several times longer in a fresh session.
    """
    parsed = records.withColumn("_v", V.parse_object(F.col("payload")))
    return parsed.select(
        "log_offset", "log_partition", "log_time", "payload",
        F.col("log_offset").alias("event_seq"), F.inline(F.transform(F.array("_v"), _decoded)),
    )


def _decoded(v: Column) -> Column:
    """The event fields of a parsed payload, and the first reason that applies against it."""
    event_time = parse_iso_instant(V.text(v, "$.Date"))
    reason = (
        F.when(F.col("payload").isNull(), "null_payload")
        .when(v.isNull(), "not_json")
        .when(V.is_absent_or_null(v, "$.Date"), "missing_date")
        .when(event_time.isNull(), "bad_date")
        .when(V.is_absent_or_null(v, "$.IsBot"), "missing_bot")
        .when(~V.is_boolean(v, "$.IsBot"), "bad_bot")
    )
    return F.struct(
        reason.alias("reason"),
        event_time.alias("event_time"),
        F.coalesce(V.text(v, "$.Type"), F.lit("")).alias("change_type"),
        V.text(v, "$.Lang").alias("lang"),
        F.coalesce(V.text(v, "$.UserName"), F.lit("")).alias("user_name"),
        V.boolean(v, "$.IsBot").alias("is_bot"),
        V.text(v, "$.PageTitle").alias("page_title"),
        V.boolean(v, "$.IsRevert").alias("is_revert"),
        V.text_or_json(v, F.col("payload"), "$.RevertDetails").alias("revert_details"),
    )


def decode_events(records: DataFrame, where: Column | None = None,
                  keep_log_columns: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Valid typed events, one per distinct log_offset.

    where: an optional predicate on event columns applied before copies are
    removed (exact, since copies are identical), so the dedup shuffle only
    carries rows the caller needs.
    columns: the event columns wanted beside event_seq; the shuffle carries no
    others.  Queries that read a result twice should ask for one set.
    """
    extra = ["log_partition", "log_time"] if keep_log_columns else []
    valid = classify_records(records).where(F.col("reason").isNull())
    if where is not None:
        valid = valid.where(where)
    wanted = EVENT_COLUMNS if columns is None else ["event_seq", *[c for c in columns if c != "event_seq"]]
    return drop_copies(valid.select(*wanted, *extra))


def drop_copies(rows: DataFrame) -> DataFrame:
    """One row per log record.

    Copies of a record share log_offset and are identical, so they decode to
    identical rows: a distinct over the whole narrow row is exact, and runs
    as a hash aggregate with map-side combining (dropDuplicates on one key
    would need a sort-based aggregate for the string columns).  Streams use
    dropDuplicates on the offset instead, to keep state small.
    """
    if rows.isStreaming:
        key = "event_seq" if "event_seq" in rows.columns else "log_offset"
        return rows.dropDuplicates([key])
    return rows.distinct()


def decode_wire_events(records: DataFrame) -> DataFrame:
    """The typed events of the log, one per distinct log_offset."""
    return decode_events(records)


def wire_event_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot become events, one per distinct log_offset, with a reason."""
    return drop_copies(
        classify_records(records)
        .where(F.col("reason").isNotNull())
        .select("log_offset", "log_partition", "reason", "payload")
    )


# DuckDB statement of the same decode, used to test the Spark code.  The views
# event_log (and the other landed tables) are registered under their names.
DECODED_EVENTS_SQL = r"""
records AS (
  SELECT * FROM event_log QUALIFY row_number() OVER (PARTITION BY log_offset ORDER BY log_time) = 1
),
parsed AS (
  SELECT *,
    CASE WHEN payload IS NOT NULL AND json_valid(payload)
              AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
  FROM records
),
fields AS (
  SELECT *,
    json_type(j, '$.Date') AS date_kind,
    json_type(j, '$.IsBot') AS bot_kind,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.Date'),
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN try_cast(json_extract_string(j, '$.Date') AS TIMESTAMPTZ) END AS ts
  FROM parsed
),
classified AS (
  SELECT log_offset, log_partition, log_time, payload,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN j IS NULL THEN 'not_json'
         WHEN date_kind IS NULL OR date_kind = 'NULL' THEN 'missing_date'
         WHEN ts IS NULL THEN 'bad_date'
         WHEN bot_kind IS NULL OR bot_kind = 'NULL' THEN 'missing_bot'
         WHEN bot_kind <> 'BOOLEAN' THEN 'bad_bot' END AS reason,
    log_offset AS event_seq,
    timezone('UTC', ts) AS event_time,
    coalesce(json_extract_string(j, '$.Type'), '') AS change_type,
    json_extract_string(j, '$.Lang') AS lang,
    coalesce(json_extract_string(j, '$.UserName'), '') AS user_name,
    CASE WHEN bot_kind = 'BOOLEAN' THEN json_extract(j, '$.IsBot')::BOOLEAN END AS is_bot,
    json_extract_string(j, '$.PageTitle') AS page_title,
    TRY_CAST(json_extract_string(j, '$.IsRevert') AS BOOLEAN) AS is_revert,
    CASE json_type(j, '$.RevertDetails')
         WHEN 'NULL' THEN NULL
         WHEN 'VARCHAR' THEN json_extract_string(j, '$.RevertDetails')
         ELSE json_extract(j, '$.RevertDetails')::VARCHAR END AS revert_details
  FROM fields
),
events AS (
  SELECT event_seq, event_time, change_type, lang, user_name, is_bot, page_title,
         is_revert, revert_details, log_partition, timezone('UTC', log_time) AS log_time
  FROM classified WHERE reason IS NULL
)
"""

DECODE_WIRE_EVENTS_SQL = "WITH " + DECODED_EVENTS_SQL + """
SELECT event_seq, event_time, change_type, lang, user_name, is_bot, page_title,
       is_revert, revert_details
FROM events
"""

WIRE_EVENT_REJECTS_SQL = "WITH " + DECODED_EVENTS_SQL + """
SELECT log_offset, log_partition, reason, payload FROM classified WHERE reason IS NOT NULL
"""
