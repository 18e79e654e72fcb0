"""Activity analytics over typed events: editors, crosses, rollups, lags, series, bursts.

Every grouping here aggregates with map-side combining first; analyses that
follow one entity through time (sessions, first edits, bursts) split the
entity's timeline into time blocks so that a very busy user or page never
lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.functions.instants import (
    MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_micros, floor_to, instant_literal,
)
from wikipulse.operators.ranges import RANGES, check_range, in_range, range_flags, widest_range


def _unpivot(wide: DataFrame, keys: list[str], fields: dict[str, str]) -> DataFrame:
    per_range = [
        F.struct(F.lit(r).alias("time_range"), *[F.col(f"{src}_{r}").alias(dst) for dst, src in fields.items()])
        for r in RANGES
    ]
    return wide.select(*keys, F.inline(F.array(*per_range)))


def distinct_editors_per_language(events: DataFrame, as_of, mode: str = "trailing") -> DataFrame:
    """Events, distinct editors and distinct bot editors per range and language.

    First one row per (lang, user) with per-range counts, then per language:
    both steps combine map-side, so a hot language or user costs one partial
    row per task.
    """
    flags = range_flags(F.col("event_time"), as_of, mode)
    ev = events.where(widest_range(F.col("event_time"), as_of, mode) & F.col("lang").isNotNull())
    per_user = ev.groupBy("lang", "user_name").agg(*[
        agg for r in RANGES for agg in (
            F.count_if(flags[r]).alias(f"n_{r}"),
            F.count_if(flags[r] & F.col("is_bot")).alias(f"b_{r}"),
        )
    ])
    per_lang = per_user.groupBy("lang").agg(*[
        agg for r in RANGES for agg in (
            F.sum(f"n_{r}").alias(f"e_{r}"),
            F.count_if(F.col(f"n_{r}") > 0).alias(f"u_{r}"),
            F.count_if(F.col(f"b_{r}") > 0).alias(f"k_{r}"),
        )
    ])
    long = _unpivot(per_lang, ["lang"], {"events": "e", "editors": "u", "bot_editors": "k"})
    return long.where(F.col("events") > 0).select("time_range", "lang", "events", "editors", "bot_editors")


def approx_distinct_editors(events: DataFrame, as_of, mode: str = "trailing", lg_k: int = 14) -> DataFrame:
    """Estimated distinct editors per range and language from mergeable HLL sketches.

    lg_k = 14 keeps the relative standard error near 0.8%.  The sketches are
    binary columns that can be stored per part and merged with hll_union_agg.
    """
    sketches = approx_editor_sketches(events, as_of, mode, lg_k)
    return sketches.select("time_range", "lang",
                           F.hll_sketch_estimate("sketch").cast("double").alias("approx_editors"))


def approx_editor_sketches(events: DataFrame, as_of, mode: str = "trailing", lg_k: int = 14) -> DataFrame:
    """(time_range, lang, events, sketch) where sketch holds the editors of that range."""
    flags = range_flags(F.col("event_time"), as_of, mode)
    ev = events.where(widest_range(F.col("event_time"), as_of, mode) & F.col("lang").isNotNull())
    wide = ev.groupBy("lang").agg(*[
        agg for r in RANGES for agg in (
            F.count_if(flags[r]).alias(f"e_{r}"),
            # The sketch library skips empty strings, and '' is a user here: prefix every name.
            F.hll_sketch_agg(F.when(flags[r], F.concat(F.lit("u:"), F.col("user_name"))), lg_k).alias(f"s_{r}"),
        )
    ])
    long = _unpivot(wide, ["lang"], {"events": "e", "sketch": "s"})
    return long.where(F.col("events") > 0).select("time_range", "lang", "events", "sketch")


def merge_editor_sketches(parts: DataFrame) -> DataFrame:
    """Combine sketches built over parts of the input into one estimate per (range, lang)."""
    return parts.groupBy("time_range", "lang").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_editors"))


def heavy_pages(events: DataFrame, as_of, mode: str = "trailing", share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Pages with about `share` of a range's events or more, found in memory that does not grow with the titles.

    Each task keeps a sketch of the `tracked` most frequent titles per range, and
    only these sketches are shuffled.  Estimates err by at most 3.5 / (1.3 *
    tracked) of the range's events, 0.03% here.  Pages are returned from
    `share` less 0.05% of the events, so none that reaches `share` is missed.
    """
    flags = range_flags(F.col("event_time"), as_of, mode)
    rows = events.where(widest_range(F.col("event_time"), as_of, mode)).select("page_title", *[flags[r].alias(f"in_{r}") for r in RANGES])
    most = int(2 / share)  # no more pages can have half of the share
    sketched = rows.agg(*[agg for r in RANGES for agg in (
        F.count_if(f"in_{r}").alias(f"t_{r}"),
        F.expr(f"approx_top_k(page_title, {most}, {tracked}) FILTER (WHERE in_{r} AND page_title IS NOT NULL)").alias(f"p_{r}"))])
    heavy = _unpivot(sketched, [], {"total": "t", "pages": "p"}).select("time_range", "total", F.inline("pages"))
    return heavy.where(F.col("count") >= (share - 0.0005) * F.col("total")).select("time_range", F.col("item").alias("page_title"), F.col("count").alias("est_events"))


def edits_per_user_quantiles(events: DataFrame, as_of, accuracy: int = 10_000) -> DataFrame:
    """Per language over the trailing month: distinct users and the 50/90/99th percentile of events per user.

    percentile_approx keeps a mergeable summary per language; with accuracy
    10,000 its rank error is at most 0.01% of the users.
    """
    ev = events.where(in_range(F.col("event_time"), "month", as_of, "trailing") & F.col("lang").isNotNull())
    per_user = ev.groupBy("lang", "user_name").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_user.groupBy("lang").agg(F.count(F.lit(1)).alias("users"), q.alias("_q")).select(
        "lang", "users", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def language_user_type_cross(events: DataFrame, as_of, mode: str = "trailing") -> DataFrame:
    """Events, creations and modifications per range, language and bot flag."""
    flags = range_flags(F.col("event_time"), as_of, mode)
    ev = events.where(widest_range(F.col("event_time"), as_of, mode) & F.col("lang").isNotNull())
    new, edit = F.col("change_type") == "new", F.col("change_type") == "edit"
    wide = ev.groupBy("lang", "is_bot").agg(*[
        agg for r in RANGES for agg in (
            F.count_if(flags[r]).alias(f"e_{r}"),
            F.count_if(flags[r] & new).alias(f"c_{r}"),
            F.count_if(flags[r] & edit).alias(f"m_{r}"),
        )
    ])
    long = _unpivot(wide, ["lang", "is_bot"], {"events": "e", "pages_created": "c", "pages_modified": "m"})
    return long.where(F.col("events") > 0).select(
        "time_range", "lang", "is_bot", "events", "pages_created", "pages_modified")


def activity_rollup(events: DataFrame, time: str, as_of, mode: str = "trailing") -> DataFrame:
    """Event counts for one range at four levels: (lang, is_bot, change_type), (lang, is_bot), lang, total."""
    check_range(time)
    ev = events.where(in_range(F.col("event_time"), time, as_of, mode))
    rolled = ev.rollup("lang", "is_bot", "change_type").agg(
        F.count(F.lit(1)).alias("events"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2)
             .otherwise(3)).cast("int")
    return rolled.select(level.alias("level"), "lang", "is_bot", "change_type", "events")


def revert_rate_per_language(events: DataFrame) -> DataFrame:
    """Per language: page-create events (is_revert set), how many are reverts, and the rate."""
    ev = events.where(F.col("is_revert").isNotNull() & F.col("lang").isNotNull())
    return ev.groupBy("lang").agg(
        F.count(F.lit(1)).alias("creates"), F.count_if("is_revert").alias("reverts")
    ).select("lang", "creates", "reverts", (F.col("reverts") / F.col("creates")).cast("double").alias("rate"))


def weekly_share_change(events: DataFrame, as_of) -> DataFrame:
    """Each language's share of creations in the trailing week and the week before, and the change."""
    now = in_range(F.col("event_time"), "week", as_of, "trailing")
    prev = in_range(F.col("event_time"), "week", _shift(as_of, timedelta(days=-7)), "trailing")
    created = events.where((F.col("change_type") == "new") & (now | prev))
    # One row per language (null included, for the totals); the table has one
    # row per language name, so the totals window over it stays tiny.
    per_lang = created.groupBy("lang").agg(F.count_if(now).alias("_n"), F.count_if(prev).alias("_p"))
    everything = Window.partitionBy()
    joined = per_lang.withColumn("_tn", F.sum("_n").over(everything)).withColumn(
        "_tp", F.sum("_p").over(everything)).where(F.col("lang").isNotNull())

    def pct(n, t):
        return F.when(F.col(t) > 0, F.col(n).cast("double") * F.lit(100.0) / F.col(t).cast("double")).otherwise(
            F.lit(0.0))

    return joined.select("lang", pct("_n", "_tn").alias("pct_now"), pct("_p", "_tp").alias("pct_prev")).withColumn(
        "change", F.col("pct_now") - F.col("pct_prev"))


def _shift(as_of, delta: timedelta) -> datetime:
    from wikipulse.functions.instants import to_utc_datetime

    return to_utc_datetime(as_of) + delta


def bot_share_by_hour(events: DataFrame) -> DataFrame:
    """Per language and UTC hour of day (0-23): events, bot events and the bots' share of them."""
    hour = (F.floor(F.pmod(F.unix_micros("event_time"), F.lit(86_400 * MICROS_PER_SECOND))
                    / F.lit(3600 * MICROS_PER_SECOND))).cast("int")
    return events.where(F.col("lang").isNotNull()).groupBy("lang", hour.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if("is_bot").alias("bot_events")
    ).withColumn("bot_share", F.col("bot_events").cast("double") / F.col("events").cast("double"))


def user_first_last_seen(events: DataFrame) -> DataFrame:
    """Per user: first and last event time, events, distinct languages, and the latest bot flag."""
    return events.groupBy("user_name").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("lang").alias("languages"),
        F.max_by("is_bot", "event_seq").alias("last_is_bot"),
    )


def late_event_lag(events_with_log_time: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: events, how many arrived over an hour or a day late, early ones, the largest lag."""
    lag_us = F.unix_micros("log_time") - F.unix_micros("event_time")
    ev = events_with_log_time.select(floor_to(F.col("log_time"), MICROS_PER_HOUR).alias("hour_start"),
                                     lag_us.alias("_lag"))
    return ev.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_lag") > 3600 * MICROS_PER_SECOND).alias("late_1h"),
        F.count_if(F.col("_lag") > 86400 * MICROS_PER_SECOND).alias("late_1d"),
        F.count_if(F.col("_lag") < 0).alias("ahead"),
        (F.max("_lag").cast("double") / F.lit(float(MICROS_PER_SECOND))).alias("max_lag_s"),
    )


def trailing_day_series(events: DataFrame, start, end, step: timedelta = timedelta(days=1),
                        length: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per anchor a in start, start+step, ..., end and language: creations and modifications in (a - length, a].

    Each event is sent only to the anchors whose range holds it (at most
    ceil(length / step) of them), computed arithmetically, then counted.
    """
    s0, s1 = epoch_micros(start), epoch_micros(end)
    st, ln = int(step / timedelta(microseconds=1)), int(length / timedelta(microseconds=1))
    t = F.unix_micros("event_time")
    # First anchor index with anchor >= t, and last with anchor < t + length (and <= end).
    first_i = F.greatest(F.lit(0), F.ceil((t - F.lit(s0)) / F.lit(st)).cast("long"))
    last_i = F.least(F.floor((t + F.lit(ln) - F.lit(1) - F.lit(s0)) / F.lit(st)).cast("long"),
                     F.lit((s1 - s0) // st))
    ev = events.where(F.col("lang").isNotNull() & F.col("change_type").isin("new", "edit")).where(
        (F.col("event_time") > instant_literal(start, -length)) & (F.col("event_time") <= instant_literal(end)))
    # With steps longer than the range, some events lie between two anchors' ranges.
    anchored = ev.where(first_i <= last_i).select("lang", "change_type", F.explode(F.sequence(first_i, last_i)).alias("_i"))
    return anchored.groupBy("_i", "lang").agg(
        F.count_if(F.col("change_type") == "new").alias("pages_created"),
        F.count_if(F.col("change_type") == "edit").alias("pages_modified"),
    ).select(F.timestamp_micros(F.lit(s0) + F.col("_i") * F.lit(st)).alias("anchor"), "lang",
             "pages_created", "pages_modified")


def page_edit_bursts(events: DataFrame, min_events: int = 10, factor: float = 5.0) -> DataFrame:
    """Hours in which a page's events reach min_events and factor times its hourly level of the previous day.

    Counts per (page, hour) first; the 24-hour look-back then runs over that
    small hourly table, partitioned by page, so a page's window holds at most
    one row per hour of the span, never its raw events.
    """
    hourly = events.where(F.col("page_title").isNotNull()).groupBy(
        "page_title", floor_to(F.col("event_time"), MICROS_PER_HOUR).alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("events"))
    hour_index = (F.unix_micros("hour_start") / F.lit(MICROS_PER_HOUR)).cast("long")
    w = Window.partitionBy("page_title").orderBy(hour_index).rangeBetween(-24, -1)
    with_base = hourly.withColumn("baseline", F.coalesce(F.sum("events").over(w), F.lit(0)).cast("double") / 24.0)
    return with_base.where((F.col("events") >= min_events) & (F.col("events") >= F.lit(factor) * F.col("baseline")))


def creation_to_first_edit(events: DataFrame, horizon: timedelta = timedelta(days=7)) -> DataFrame:
    """For each creation, the first edit of the same page and language strictly after it and within the horizon.

    Skew-safe as-of lookup without pairing creations with edits:
    (1) within the creation's own UTC hour, a window over that page-hour finds
        the first edit strictly after it;
    (2) across later hours, a per-(page, hour) minimum edit time is taken over
        the following hours up to the horizon, on a table with at most one row
        per page and hour.
    The earlier of the two, if within the horizon, is the first edit.
    """
    hz = int(horizon / timedelta(microseconds=1))
    hz_hours = -(-hz // MICROS_PER_HOUR)
    keyed = events.where(F.col("lang").isNotNull() & F.col("page_title").isNotNull()
                         & F.col("change_type").isin("new", "edit"))
    keyed = keyed.select("event_seq", "lang", "page_title", "event_time", "change_type",
                         F.unix_micros("event_time").alias("_t"))
    keyed = keyed.withColumn("_h", F.floor(F.col("_t") / F.lit(MICROS_PER_HOUR)).cast("long"))
    is_edit = F.col("change_type") == "edit"
    page_hour = Window.partitionBy("lang", "page_title", "_h")
    same_hour = page_hour.orderBy("_t").rangeBetween(1, Window.unboundedFollowing)
    # Both the first later edit within the hour and the hour's first edit come
    # from one shuffle by (lang, page_title, hour), checkpointed so that the two
    # uses below read it instead of decoding the events again.
    windowed = keyed.withColumn("_next_local", F.min(F.when(is_edit, F.col("_t"))).over(same_hour)).withColumn(
        "_emin_row", F.min(F.when(is_edit, F.col("_t"))).over(page_hour)).checkpoint()
    local = windowed.where(F.col("change_type") == "new")
    hourly = windowed.groupBy("lang", "page_title", "_h").agg(F.min("_emin_row").alias("_emin"))
    later = Window.partitionBy("lang", "page_title").orderBy("_h").rangeBetween(1, hz_hours)
    hourly = hourly.withColumn("_next_later", F.min("_emin").over(later)).drop("_emin")
    joined = local.join(hourly, ["lang", "page_title", "_h"], "left")
    first = F.least(F.col("_next_local"), F.col("_next_later"))
    first = F.when(first <= F.col("_t") + F.lit(hz), first)
    out = joined.select("event_seq", "lang", "page_title", F.col("event_time").alias("created_at"),
                        F.timestamp_micros(first).alias("first_edit_at"))
    return out.withColumn("minutes", ((F.unix_micros("first_edit_at") - F.unix_micros("created_at")).cast("double")
                                      / F.lit(60.0 * MICROS_PER_SECOND)))


def editor_sessions(events: DataFrame, gap: timedelta = timedelta(minutes=30),
                    block: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per user, sessions of events separated by more than `gap`.

    Each user's timeline is cut into fixed time blocks: sessions are found
    inside (user, block) partitions, then stitched across block edges using a
    per-(user, block) summary, so no task holds a busy user's whole history.
    """
    gap_us = int(gap / timedelta(microseconds=1))
    blk = int(block / timedelta(microseconds=1))
    ev = events.select("user_name", "event_time", "page_title", "is_bot",
                       F.unix_micros("event_time").alias("_t"))
    ev = ev.withColumn("_b", F.floor(F.col("_t") / F.lit(blk)).cast("long"))
    w = Window.partitionBy("user_name", "_b").orderBy("_t")
    prev_t = F.lag("_t").over(w)
    ev = ev.withColumn("_new", prev_t.isNull() | (F.col("_t") - prev_t > F.lit(gap_us)))
    # Checkpointed: the block summary and the final join both read these rows.
    ev = ev.withColumn("_local_start", F.max(F.when(F.col("_new"), F.col("_t"))).over(
        w.rowsBetween(Window.unboundedPreceding, 0))).checkpoint()
    blocks = ev.groupBy("user_name", "_b").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        F.count_if("_new").alias("_sessions"), F.max("_local_start").alias("_tail_start"))
    bw = Window.partitionBy("user_name").orderBy("_b")
    blocks = blocks.withColumn("_prev_last", F.lag("_last").over(bw))
    blocks = blocks.withColumn("_continues", F.col("_prev_last").isNotNull()
                               & (F.col("_first") - F.col("_prev_last") <= F.lit(gap_us)))
    # The start of the session running at the end of a block, following chains of
    # single-session blocks that continue from the block before.
    resets = ~F.col("_continues") | (F.col("_sessions") > 1)
    blocks = blocks.withColumn("_own_tail", F.when(resets, F.col("_tail_start")))
    blocks = blocks.withColumn("_carried", F.last("_own_tail", ignorenulls=True).over(
        bw.rowsBetween(Window.unboundedPreceding, -1)))
    blocks = blocks.select("user_name", "_b", "_first", "_continues", "_carried")
    joined = ev.join(blocks, ["user_name", "_b"])
    in_first_local = F.col("_local_start") == F.col("_first")
    start = F.when(F.col("_continues") & in_first_local, F.col("_carried")).otherwise(F.col("_local_start"))
    sess = joined.withColumn("_start", start)
    return sess.groupBy("user_name", "_start").agg(
        F.max("event_time").alias("session_last"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("page_title").alias("pages"),
        F.count_if("is_bot").alias("bot_events"),
    ).select("user_name", F.timestamp_micros("_start").alias("session_start"), "session_last", "events", "pages",
             "bot_events")


def log_partition_health(records: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Per log partition: landed rows, records, replays, offset range and gaps, times, and records out of time order.

    A record is out of order when its log_time is earlier than that of the
    record with the next smaller offset in its partition.  Offsets are cut
    into blocks: neighbours are compared inside (partition, block) windows,
    and each block's first record against the previous block's last record on
    a per-block summary, so a large partition is never sorted in one task.
    """
    recs = records.groupBy("log_partition", "log_offset", "log_time").agg(
        F.count(F.lit(1)).alias("_copies")).withColumn(
        "_b", F.floor(F.col("log_offset") / F.lit(block_size)).cast("long"))
    w = Window.partitionBy("log_partition", "_b").orderBy("log_offset")
    recs = recs.withColumn("_ooo", F.coalesce(F.col("log_time") < F.lag("log_time").over(w), F.lit(False)))
    blocks = recs.groupBy("log_partition", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_copies").alias("_rows"), F.count_if("_ooo").alias("_ooo_n"),
        F.min("log_offset").alias("_min"), F.max("log_offset").alias("_max"),
        F.min("log_time").alias("_tmin"), F.max("log_time").alias("_tmax"),
        F.min_by("log_time", "log_offset").alias("_first_time"),
        F.max_by("log_time", "log_offset").alias("_last_time"))
    bw = Window.partitionBy("log_partition").orderBy("_b")
    blocks = blocks.withColumn("_edge_ooo", F.coalesce(
        (F.col("_first_time") < F.lag("_last_time").over(bw)).cast("long"), F.lit(0)))
    per_part = blocks.groupBy("log_partition").agg(
        F.sum("_rows").alias("rows"), F.sum("_n").alias("records"), F.min("_min").alias("min_offset"), F.max("_max").alias("max_offset"),
        F.min("_tmin").alias("first_log_time"), F.max("_tmax").alias("last_log_time"),
        (F.sum("_ooo_n") + F.sum("_edge_ooo")).alias("out_of_order"))
    return per_part.select(
        "log_partition", "rows", "records", (F.col("rows") - F.col("records")).alias("replayed"),
        "min_offset", "max_offset", (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
        "first_log_time", "last_log_time", F.col("out_of_order").cast("long").alias("out_of_order"))
