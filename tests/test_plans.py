"""Physical-plan checks: no row-at-a-time Python, no single-partition exchange over raw rows,
and scans read only the columns a job needs."""

import os
import re

import pytest

from jobpulse.plans import api, history, listings

# Batch jobs without side effects, checked on their physical plans.
JOBS = [
    listings.role_share, listings.title_value_counts, listings.top_titles, listings.title_rule_hits,
    listings.listing_trend_by_group, listings.listing_rescrape_latest, listings.company_top_hiring,
    listings.approx_distinct_listings_by_group, listings.skill_mention_counts, listings.top_skills,
    listings.job_skills_encoding, listings.skill_name_variants, listings.skill_prevalence,
    listings.skill_by_role, listings.skills_listing_coverage, listings.skill_trend_monthly,
    listings.postings_skills_features, listings.approx_top_skills,
    history.history_role_share, history.geo_counts, history.grade_mix, history.employment_type_mix,
    history.remote_share_by_role, history.posting_trend, history.salary_distribution, history.salary_by_state,
    history.salary_quartiles_approx, history.description_skill_match, history.keyword_flags,
    history.skill_dictionary_counts, history.dictionary_skills_by_role, history.slice_cube,
    history.description_tokens, history.tfidf_vocabulary, history.tfidf_weights,
    history.description_top_keywords, history.top_keyword_frequency,
    api.paged_scan_replay, api.paged_scan_resume, api.api_items_explode, api.api_items_flatten,
    api.api_first_seen_dedup, api.dedup_shape_audit, api.null_fractions, api.dropped_state_values,
    api.page_fault_report, api.term_overlap_pairs, api.history_append, api.extract_table_diff,
    api.upsert_change_audit, api.run_over_run_churn, api.salary_by_pay_period, history.posting_close_window,
]

# Operators that may feed a single-partition exchange: their output is already
# aggregated or cut to a top-k.
BOUNDED = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject")
PASS_THROUGH = re.compile(r"^[\s:+-]*(Project|Filter|Sort |Sort\[|SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin|"
                          r"BroadcastExchange|Exchange hashpartitioning|AQEShuffleRead)")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, base, job):
    plan = _plan(job(spark, base))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # look through row-preserving operators to the one that produces the rows
            child = next(s for s in lines[i + 1:] if re.search(r"[A-Za-z]", s) and not PASS_THROUGH.search(s))
            assert any(op in child for op in BOUNDED), f"single-partition exchange over {child.strip()}"


def test_scans_are_pruned(spark, base):
    plan = _plan(listings.role_share(spark, base))
    assert "ReadSchema: struct<job_title:string>" in plan
    plan = _plan(api.paged_scan_resume(spark, base))
    assert "body" in plan
    plan = _plan(history.posting_trend(spark, base))
    assert "ReadSchema: struct<role:string,posted_date:date>" in plan


def test_bodies_are_fetched_after_pages_are_chosen(spark, base):
    """Even without broadcasts, bodies meet nothing but the place of their own page."""
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        execution = api.api_items_explode(spark, base)._jdf.queryExecution()
        plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(execution, "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
    nodes = [n for n in re.split(r"\n\n+", plan) if re.search(r"^\(\d+\) \w*(Exchange|Aggregate)", n) and "body#" in n]
    assert nodes and all("hashpartitioning(_row#" in node for node in nodes)


def test_bodies_are_never_broadcast(spark, base):
    """Small compressed files hold large bodies, and few chosen pages must not keep all bodies in one task."""
    execution = api.api_items_explode(spark, base)._jdf.queryExecution()
    plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(execution, "formatted")
    nodes = [n for n in re.split(r"\n\n+", plan) if re.search(r"^\(\d+\) \w*Exchange", n) and "body#" in n]
    assert nodes and not any("BroadcastExchange" in node for node in nodes)


def test_scans_are_not_shuffled_unless_asked(spark, base):
    from jobpulse.sources import tables

    assert "RoundRobinPartitioning" not in _plan(tables.read_table(spark, base, "job_postings"))
    assert "RoundRobinPartitioning" in _plan(tables.read_table(spark, base, "job_postings", partitions=6))
