"""Stored-postings reports and text features against their reference SQL."""

import pytest

from jobpulse.plans import history as jobs
from jobpulse.plans import history_sql as sql

from helpers import assert_same, duck_for

CASES = [
    (jobs.history_role_share, sql.HISTORY_ROLE_SHARE),
    (jobs.geo_counts, sql.GEO_COUNTS),
    (jobs.grade_mix, sql.GRADE_MIX),
    (jobs.employment_type_mix, sql.EMPLOYMENT_TYPE_MIX),
    (jobs.remote_share_by_role, sql.REMOTE_SHARE_BY_ROLE),
    (jobs.posting_trend, sql.POSTING_TREND),
    (jobs.open_postings_daily, sql.OPEN_POSTINGS_DAILY),
    (jobs.salary_distribution, sql.SALARY_DISTRIBUTION),
    (jobs.salary_by_state, sql.SALARY_BY_STATE),
    (jobs.description_skill_match, sql.DESCRIPTION_SKILL_MATCH),
    (jobs.keyword_flags, sql.KEYWORD_FLAGS),
    (jobs.skill_dictionary_counts, sql.SKILL_DICTIONARY_COUNTS),
    (jobs.dictionary_skills_by_role, sql.DICTIONARY_SKILLS_BY_ROLE),
    (jobs.slice_cube, sql.SLICE_CUBE),
    (jobs.description_tokens, sql.DESCRIPTION_TOKENS),
    (jobs.tfidf_vocabulary, sql.TFIDF_VOCABULARY),
    (jobs.tfidf_weights, sql.TFIDF_WEIGHTS),
    (jobs.description_top_keywords, sql.DESCRIPTION_TOP_KEYWORDS),
    (jobs.top_keyword_frequency, sql.TOP_KEYWORD_FREQUENCY),
]


@pytest.mark.parametrize("where", ["sf", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, odd_dir, where, job, reference):
    base = sf_dir if where == "sf" else odd_dir
    assert_same(job(spark, base), duck_for(base), reference)


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_close_window(spark, sf_dir, odd_dir, where):
    base = sf_dir if where == "sf" else odd_dir
    assert_same(jobs.posting_close_window(spark, base), duck_for(base), sql.POSTING_CLOSE_WINDOW)


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_salary_trend_monthly(spark, sf_dir, odd_dir, where):
    base = sf_dir if where == "sf" else odd_dir
    assert_same(jobs.salary_trend_monthly(spark, base), duck_for(base), sql.SALARY_TREND_MONTHLY)
