"""Physical plans: top-k limits before the shuffle, one JSON parse, no Python evaluation."""

import os


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_groups_before_the_shuffle(spark, data_dir):
    from wikipulse.plans import catalog

    plan = _plan(catalog.top_users(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_statistics_run_without_python(spark, data_dir):
    from wikipulse.plans import catalog

    for q in (catalog.pages_created_counts, catalog.user_tallies, catalog.created_shares_per_language):
        plan = _plan(q(spark, os.path.join(data_dir, "sf0.001")))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_payload_is_parsed_once(spark, data_dir):
    from wikipulse.plans import catalog

    plan = catalog.range_filter(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_cap_per_feed_ranks_within_buckets_not_whole_feeds(spark, data_dir):
    import re

    from wikipulse.plans import catalog

    plan = _plan(catalog.cap_per_feed(spark, os.path.join(data_dir, "sf0.001")))
    ranking_windows = re.findall(r"Window \[row_number\(\)[^\n]*?\], \[([^\]]*)\]", plan)
    assert ranking_windows and all("_b#" in keys for keys in ranking_windows)


def test_counts_shuffle_no_titles_or_names(spark, data_dir):
    import re

    from wikipulse.plans import catalog

    tables = os.path.join(data_dir, "sf0.001")
    for q in (catalog.pages_created_counts, catalog.revert_rate_per_language):
        keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", _plan(q(spark, tables)))
        assert keys and not any("page_title" in k or "user_name" in k for k in keys)


def test_event_fields_are_derived_outside_generated_code(spark, data_dir):
    from wikipulse.plans import catalog

    decoded = catalog.decode_wire_events(spark, os.path.join(data_dir, "sf0.001"))
    decoded.collect()
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    parts = debug.codegenStringSeq(decoded._jdf.queryExecution().executedPlan())
    sizes = [parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())]
    assert sizes and max(sizes) < 2000, sizes
