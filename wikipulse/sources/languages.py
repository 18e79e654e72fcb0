"""Language of a wiki from the host of an event URI.

Two rules:

* label (default): the name of the language whose code equals the host's first
  dot-separated label; 'English' when none does.
* substring: the original producer's rule, kept for comparison: the first
  language, in table order, whose code occurs anywhere in the host.  It gives
  odd answers on purpose (most hosts contain some two-letter code).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LANGUAGE = "English"


def uri_host(uri: Column) -> Column:
    """The part after '://' up to the first '/', ':' or '?', lower-cased; '' if none."""
    return F.lower(F.coalesce(F.regexp_extract(uri, r"://([^/:?]*)", 1), F.lit("")))


def with_language_by_label(df: DataFrame, languages: DataFrame, host_col: str = "host",
                           out_col: str = "lang") -> DataFrame:
    """Add the language whose code equals the first host label."""
    lookup = languages.select(F.col("code").alias("_code"), F.col("name").alias("_lang_name"))
    label = F.substring_index(F.col(host_col), ".", 1)
    joined = df.withColumn("_label", label).join(lookup, F.col("_label") == F.col("_code"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_lang_name"), F.lit(DEFAULT_LANGUAGE))).drop(
        "_label", "_code", "_lang_name"
    )


def with_language_by_substring(df: DataFrame, languages: DataFrame, host_col: str = "host",
                               out_col: str = "lang") -> DataFrame:
    """Add the first language, by priority, whose code occurs anywhere in the host.

    Each distinct host is cut into its substrings of up to the longest code's
    length, which are joined with the codes; the events then look up their host.
    """
    longest = languages.agg(F.max(F.length("code"))).first()[0] or 0
    hosts = df.select(F.col(host_col).alias("_host")).where(F.length("_host") > 0).distinct()
    starts = hosts.select("_host", F.explode(F.sequence(F.lit(1), F.length("_host"))).alias("_at"))
    pieces = starts.select("_host", F.explode(F.sequence(F.lit(1), F.lit(max(1, longest)))).alias("_n"), "_at").select(
        "_host", F.substring(F.col("_host"), F.col("_at"), F.col("_n")).alias("_piece")).distinct()
    found = pieces.join(languages, F.col("_piece") == F.col("code")).groupBy("_host").agg(
        F.min_by("name", "priority").alias("_lang_name"))
    return df.join(found, F.col(host_col) == F.col("_host"), "left").withColumn(
        out_col, F.coalesce("_lang_name", F.lit(DEFAULT_LANGUAGE))).drop("_host", "_lang_name")
