"""Listing and skills jobs against their reference SQL, on sf0.01 and the odd tables."""

import pytest

from jobpulse.plans import listings as jobs
from jobpulse.plans import listings_sql as sql

from helpers import assert_same, duck_for

CASES = [
    (jobs.role_share, sql.ROLE_SHARE),
    (jobs.job_title_grouping, sql.JOB_TITLE_GROUPING),
    (jobs.title_value_counts, sql.TITLE_VALUE_COUNTS),
    (jobs.top_titles, sql.TOP_TITLES),
    (jobs.title_rule_hits, sql.TITLE_RULE_HITS),
    (jobs.listing_trend_by_group, sql.LISTING_TREND_BY_GROUP),
    (jobs.listing_preview, sql.LISTING_PREVIEW),
    (jobs.row_numbering, sql.ROW_NUMBERING),
    (jobs.listing_rescrape_latest, sql.LISTING_RESCRAPE_LATEST),
    (jobs.company_top_hiring, sql.COMPANY_TOP_HIRING),
    (jobs.company_skill_demand, sql.COMPANY_SKILL_DEMAND),
    (jobs.skill_mention_counts, sql.SKILL_MENTION_COUNTS),
    (jobs.top_skills, sql.TOP_SKILLS),
    (jobs.skill_name_variants, sql.SKILL_NAME_VARIANTS),
    (jobs.skill_prevalence, sql.SKILL_PREVALENCE),
    (jobs.job_skills_encoding, sql.JOB_SKILLS_ENCODING),
    (jobs.skill_by_role, sql.SKILL_BY_ROLE),
    (jobs.skills_listing_coverage, sql.SKILLS_LISTING_COVERAGE),
    (jobs.skill_trend_monthly, sql.SKILL_TREND_MONTHLY),
    (jobs.frequent_skill_sets, sql.FREQUENT_SKILL_SETS),
    (jobs.postings_skills_features, sql.POSTINGS_SKILLS_FEATURES),
]


@pytest.mark.parametrize("where", ["sf", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, odd_dir, where, job, reference):
    base = sf_dir if where == "sf" else odd_dir
    assert_same(job(spark, base), duck_for(base), reference)


def test_one_hot_wide_matches_flags(spark, sf_dir):
    wide = jobs.skill_one_hot_wide(spark, sf_dir)
    names = [r.skill for r in jobs.top_skills(spark, sf_dir).orderBy("rank").collect()]
    assert wide.columns == ["posting_id", "job_skills", "job_skills_list"] + names
    encoded = jobs.job_skills_encoding(spark, sf_dir)
    want = sorted((r.posting_id, r.job_skills, tuple(r.skill_flags)) for r in encoded.collect())
    got = sorted((r.posting_id, r.job_skills, tuple(r[n] for n in names)) for r in wide.collect())
    assert got == want


def test_one_hot_refuses_a_skill_named_like_a_column(spark):
    from jobpulse.operators import skills as S

    # made-up skills rows whose most-mentioned skill collides with a column name
    rows = spark.createDataFrame([(1, "posting_id, sql"), (2, "Posting_ID"), (3, "sql")], "posting_id bigint, job_skills string")
    names = S.collect_top_names(S.top_skills(S.clean_lists(rows), 10))
    assert names[0] == "posting_id"
    with pytest.raises(ValueError):
        S.one_hot_wide(S.encode(rows, 10, names=names), names)
    assert S.one_hot_wide(S.encode(rows, 10, names=names), names, prefix="skill_").columns[-2:] == [
        "skill_posting_id", "skill_sql"]
