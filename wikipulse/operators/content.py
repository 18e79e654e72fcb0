"""How much text each wiki language gains and loses, from the page lengths in recent-change frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions import variants as V
from wikipulse.functions.instants import utc_date
from wikipulse.sources.feeds import RECENT_CHANGE, classify_frames
from wikipulse.sources.languages import with_language_by_label


def content_growth(frames: DataFrame, languages: DataFrame) -> DataFrame:
    """(day, lang, changes, added, removed) over edits and creations, in characters per UTC day.

    A frame received again (same id and data) is the same change; only digests
    of the frames are shuffled to find those.  An old length that is absent or
    null counts as 0, and a change whose lengths are not whole JSON numbers is
    left out.
    """
    valid = classify_frames(frames.where(F.col("feed") == RECENT_CHANGE)).where(
        F.col("reason").isNull() & F.col("change_type").isin("edit", "new"))
    v = V.parse_object(F.col("data"))
    lengths = F.struct(
        F.try_variant_get(v, "$.length.new", "long").alias("new"), V.json_kind(v, "$.length.new").alias("new_kind"),
        F.try_variant_get(v, "$.length.old", "long").alias("old"), V.json_kind(v, "$.length.old").alias("old_kind"))
    changes = valid.select(
        utc_date(F.col("event_time")).alias("day"), "host", F.inline(F.array(lengths)),
        F.sha2(F.concat(F.length("id").cast("string"), F.lit(":"), "id", "data"), 256).alias("frame"))
    known = changes.where((F.col("new_kind") == "BIGINT") & F.coalesce(F.col("old_kind").isin("BIGINT", "VOID"), F.lit(True)))
    grown = known.select("day", "host", "frame", (F.col("new") - F.coalesce("old", F.lit(0))).alias("grown")).distinct()
    return with_language_by_label(grown, languages).groupBy("day", "lang").agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum(F.greatest("grown", F.lit(0))).alias("added"),
        F.sum(F.greatest(-F.col("grown"), F.lit(0))).alias("removed"))
