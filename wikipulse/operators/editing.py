"""How people edit: who works on a page at the same time, where they go next, and what was known about them.

All of it follows pages or users through time.  Timelines are cut into blocks of
an hour that are worked on apart.  What a block needs of its neighbour travels
there as copies or as one summary row, so the busiest page or user is spread
over as many tasks as it has active hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.functions import variants as V
from wikipulse.functions.instants import MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND
from wikipulse.sources import storage
from wikipulse.sources.feeds import PAGE_CREATE, RECENT_CHANGE, classify_frames

AT_WORK = 30 * MICROS_PER_MINUTE


def _block(micros: Column) -> Column:
    return F.floor(micros / F.lit(MICROS_PER_HOUR)).cast("long")


def page_edits(events: DataFrame) -> DataFrame:
    """(event_seq, lang, page_title, user_name, t): edits and creations by people, with the time in microseconds."""
    return events.where(F.col("change_type").isin("edit", "new") & ~F.col("is_bot") & (F.col("user_name") != "")
                        & F.col("lang").isNotNull() & F.col("page_title").isNotNull()).select(
        "event_seq", "lang", "page_title", "user_name", F.unix_micros("event_time").alias("t"))


def simultaneous_editors(edits: DataFrame) -> DataFrame:
    """Pages that two or more people edited at the same time; an edit keeps its editor at work for 30 minutes.

    (lang, page_title, peak, peak_at, shared_s): the most editors at one moment,
    the first such moment, and the seconds with at least two.  Within a block,
    every editor's edits become stretches that don't overlap, and the editors
    at work are the running sum of stretches begun less those ended.
    """
    page = ["lang", "page_title"]
    blocks = F.array_distinct(F.array(_block(F.col("t")), _block(F.col("t") + (AT_WORK - 1))))
    own = Window.partitionBy(*page, "block", "user_name").orderBy("t")
    first, last = F.col("block") * MICROS_PER_HOUR, (F.col("block") + 1) * MICROS_PER_HOUR
    stretches = edits.select(*page, "user_name", "t", F.explode(blocks).alias("block")).distinct().withColumn(
        "until", F.least(F.lead("t").over(own), F.col("t") + AT_WORK, last)).withColumn("since", F.greatest("t", first)).where("until > since")
    steps = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))
    moments = stretches.select(*page, "block", F.inline(steps)).groupBy(*page, "block", "at").agg(F.sum("step").alias("step"))
    timeline = Window.partitionBy(*page, "block").orderBy("at")
    working = moments.withColumn("n", F.sum("step").over(timeline)).withColumn("lasts", F.lead("at").over(timeline) - F.col("at")).where("n >= 2")
    # The most editors first, then the earliest moment.
    peak = F.max(F.struct("n", (-F.col("at")).alias("before")))
    return working.groupBy(*page).agg(peak.alias("_p"), F.sum("lasts").alias("_shared")).select(
        *page, F.col("_p.n").cast("long").alias("peak"), F.timestamp_micros(-F.col("_p.before")).alias("peak_at"), (F.col("_shared") / F.lit(float(MICROS_PER_SECOND))).alias("shared_s"))


def editing_paths(edits: DataFrame) -> DataFrame:
    """How often people turned from one page to another within 30 minutes: (lang, from_page, to_page, moves, editors, share).

    share is the part of all moves from from_page in that language.  A block
    holds copies of the edits in the half hour after it, so the successor of
    its last edit is there too.
    """
    blocks = F.array_distinct(F.array(_block(F.col("t")), _block(F.col("t") - AT_WORK)))
    order = Window.partitionBy("lang", "user_name", "block").orderBy("t", "event_seq")
    placed = edits.select("*", F.explode(blocks).alias("block"))
    following = placed.withColumn("to_page", F.lead("page_title").over(order)).withColumn("gap", F.lead("t").over(order) - F.col("t"))
    moves = following.where((F.col("block") == _block(F.col("t"))) & (F.col("gap") <= AT_WORK) & (F.col("to_page") != F.col("page_title")))
    path = ["lang", "from_page", "to_page"]
    by_editor = moves.withColumnRenamed("page_title", "from_page").groupBy(*path, "user_name").agg(F.count(F.lit(1)).alias("moves"))
    paths = storage.checkpointed(by_editor.groupBy(*path).agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("editors")))
    left = paths.groupBy("lang", "from_page").agg(F.sum("moves").alias("_all"))
    return paths.join(left, ["lang", "from_page"]).select(*path, "moves", "editors", (F.col("moves") / F.col("_all")).alias("share"))


def changes_with_editor_profile(frames: DataFrame) -> DataFrame:
    """Every recent change with what its editor's latest page creation until then told: bot flag and edit count.

    (event_seq, event_time, user_name, is_bot, profile_seq, known_is_bot,
    known_edit_count).  A creation at the very time of the change counts; of
    several at one time the last in landing order does.  The count is null
    unless the frame has a whole number.
    """
    valid = classify_frames(frames).where("reason IS NULL")
    performer = V.parse_object(F.when(F.col("feed") == PAGE_CREATE, F.col("data")))
    count = F.when(V.json_kind(performer, "$.performer.user_edit_count") == "BIGINT", F.try_variant_get(performer, "$.performer.user_edit_count", "bigint"))
    own = F.struct(F.col("event_seq").alias("seq"), F.col("is_bot").alias("bot"), count.alias("count"))
    rows = valid.where((F.col("feed") == RECENT_CHANGE) | ((F.col("feed") == PAGE_CREATE) & (F.col("user_name") != ""))).select(
        "event_seq", "event_time", "user_name", "is_bot", F.when(F.col("feed") == PAGE_CREATE, own).alias("profile"), _block(F.unix_micros("event_time")).alias("block"))
    until = Window.partitionBy("user_name", "block").orderBy("event_time", F.col("profile").isNull(), "event_seq")
    rows = storage.checkpointed(rows.withColumn("latest", F.last("profile", ignorenulls=True).over(until.rowsBetween(Window.unboundedPreceding, 0))))
    # One row for each user and hour with a profile; it holds until the user's next one.
    ends = rows.where("profile IS NOT NULL").groupBy("user_name", "block").agg(F.max_by("profile", F.struct("event_time", "event_seq")).alias("profile"))
    hours = rows.select("user_name", "block").distinct().join(ends, ["user_name", "block"], "left")
    earlier = Window.partitionBy("user_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("user_name", "block", F.last("profile", ignorenulls=True).over(earlier).alias("carried"))
    known = F.coalesce("latest", "carried")
    return rows.where("profile IS NULL").join(carried, ["user_name", "block"]).withColumn("known", known).select(
        "event_seq", "event_time", "user_name", "is_bot", F.col("known.seq").alias("profile_seq"), F.col("known.bot").alias("known_is_bot"),
        F.col("known.count").alias("known_edit_count"))


def monthly_wiki_report(history: DataFrame, active: int = 5, very_active: int = 100) -> DataFrame:
    """Edits, new pages, the bots' part and the editors of every wiki language and UTC month, from the change history.

    An editor is a person with a change there; `active` and `very_active` are the
    changes that make one so.  A new editor has no change in that language in an
    earlier month.
    """
    days = F.floor(F.unix_micros("event_time") / F.lit(24 * MICROS_PER_HOUR)).cast("int")
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")
    person = ~F.col("is_bot") & (F.col("user_name") != "")
    by_user = history.where(F.col("lang").isNotNull() & F.col("change_type").isin("edit", "new")).groupBy(month.alias("month"), "lang", "user_name").agg(
        F.count_if(F.col("change_type") == "edit").alias("edits"), F.count_if(F.col("change_type") == "new").alias("created"),
        F.count_if("is_bot").alias("bots"), F.count_if(person).alias("own"))
    first = F.min(F.when(F.col("own") > 0, F.col("month"))).over(Window.partitionBy("lang", "user_name"))
    return by_user.withColumn("first", first).groupBy("month", "lang").agg(
        F.sum("edits").alias("edits"), F.sum("created").alias("pages_created"), F.sum("bots").alias("bot_changes"),
        F.count_if(F.col("own") > 0).alias("editors"), F.count_if(F.col("own") >= active).alias("active_editors"),
        F.count_if(F.col("own") >= very_active).alias("very_active_editors"),
        F.count_if((F.col("own") > 0) & (F.col("first") == F.col("month"))).alias("new_editors"))
