"""Reports over the stored clean postings table (``posting_history``).

Role here is the search term that found a posting; job_group comes from the title rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse import defaults
from jobpulse.operators import history as H
from jobpulse.operators import listings as L
from jobpulse.operators import role_model as R
from jobpulse.operators import similarity as S
from jobpulse.operators import text_features as T
from jobpulse.operators.skill_index import tag_texts
from jobpulse.operators.skills import clean_lists
from jobpulse.session import work_dir
from jobpulse.sources import tables

KEY = defaults.POSTING_KEY


def _postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.posting_history(spark, base_dir)


def history_role_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role-group share among stored postings, from the published titles."""
    return L.role_share(L.group_titles(_postings(spark, base_dir), title="title"))


def geo_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per state and city with state subtotals and a grand total."""
    return H.geo_counts(_postings(spark, base_dir))


def grade_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings and share per pay-plan code."""
    return H.mix(_postings(spark, base_dir), [], "job_grade").select("job_grade", "postings", "share")


def employment_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per search role and employment type, with share of the role."""
    return (H.mix(_postings(spark, base_dir), ["role"], "employment_type", ["role"])
            .select("role", "employment_type", "postings", "share"))


def remote_share_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of postings flagged remote per search role."""
    return H.remote_share(_postings(spark, base_dir)).select("role", "postings", "remote", "share")


def posting_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per publication month and search role."""
    return H.monthly(_postings(spark, base_dir)).select("month", "role", "postings")


def salary_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary midpoint count, extremes and quartiles per search role."""
    return H.salary_summary(_postings(spark, base_dir), "role")


def salary_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary midpoint count, extremes and quartiles per state."""
    return H.salary_summary(_postings(spark, base_dir), "state")


def salary_quartiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary midpoint quartiles per search role from a quantile sketch."""
    return H.salary_summary_approx(_postings(spark, base_dir), "role")


def description_skill_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary skills each description names as a whole word or phrase."""
    return H.with_skills_found(_postings(spark, base_dir)).select(*KEY, "skills_found")


def keyword_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 flags for the four headline skills found in each description."""
    return H.keyword_flags(_postings(spark, base_dir))


def skill_dictionary_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings naming each dictionary skill and their share."""
    return H.dictionary_counts(_postings(spark, base_dir))


def dictionary_skills_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per search role, postings naming each dictionary skill, ranked."""
    return H.dictionary_by_role(_postings(spark, base_dir))


def slice_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings by seniority, state and skill cluster with all subtotals."""
    return H.slice_cube(_postings(spark, base_dir))


def salary_trend_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary midpoint count, median and mean per publication month and search role."""
    return H.salary_trend(_postings(spark, base_dir)).select("month", "role", "n", "median_mid", "mean_mid")


def posting_close_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between publication and application close per search role: a hiring-urgency signal."""
    return H.close_window(_postings(spark, base_dir))


def open_postings_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings open for application on each day per search role, with the day's openings and closings."""
    return H.open_daily(_postings(spark, base_dir))


# ---- text features -------------------------------------------------------------------

def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.with_doc_id(_postings(spark, base_dir).select(*KEY), KEY)


def description_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept word tokens and their counts per stored description."""
    docs = _docs(spark, base_dir)
    counts = T.term_counts(docs)
    return docs.join(counts, T.DOC_ID).select(*KEY, "term", "n")


def tfidf_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The thousand tokens with the highest total count over all descriptions."""
    return T.vocabulary(T.term_counts(_docs(spark, base_dir)))


def _weights(spark: SparkSession, base_dir: str):
    docs = _docs(spark, base_dir)
    counts = T.term_counts(docs)
    vocab = T.vocabulary(counts)
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    return docs, T.weighted_terms(counts, vocab, n_docs)


def tfidf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF weight per description and vocabulary term."""
    docs, weighted = _weights(spark, base_dir)
    return T.weight_rows(docs, weighted, KEY)


def description_top_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten top TF-IDF terms per description, listed skills weighted threefold."""
    docs, weighted = _weights(spark, base_dir)
    ranked = weighted.select(*T.DOC_ID, T.ranked_keywords(F.col("terms")).alias("top_keywords"))
    out = docs.join(ranked, T.DOC_ID, "left")
    return out.select(*KEY, F.coalesce(F.col("top_keywords"), F.array().cast("array<string>"))
                      .alias("top_keywords"))


def top_keyword_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many keyword lists each term appears in, and whether it is a listed skill."""
    _, weighted = _weights(spark, base_dir)
    terms = weighted.select(F.explode(T.ranked_keywords(F.col("terms"))).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("postings"))
    return counts.select("term", "postings", F.col("term").isin(defaults.BOOSTED_SKILLS).alias("is_listed_skill"))


def similar_postings(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """For each stored posting, the five others with the most similar descriptions.

    Similarity is the cosine of the TF-IDF weights. Postings without any vocabulary term have no row.
    """
    docs, weighted = _weights(spark, base_dir)
    found = S.most_similar(S.with_vector(weighted), top, work_dir(spark, "posting-vectors"))
    once = docs.dropDuplicates(T.DOC_ID)
    others = once.select(*[F.col(c).alias(o) for c, o in zip(T.DOC_ID, ("o1", "o2"))], *[F.col(c).alias(f"similar_{c}") for c in KEY])
    return once.join(found, T.DOC_ID).join(others, ["o1", "o2"]).select(*KEY, "rank", *[f"similar_{c}" for c in KEY], "similarity")


def description_role_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """A role group learned from the description for each stored posting, to suggest one where the title rules leave Other.

    Titles with a group train the model, save those published on a day of the month divisible
    by five, which test it. Only descriptions count; equal ones get the same group.
    """
    text = F.coalesce("description", F.lit(""))
    split = (F.when(F.col("job_group") == defaults.OTHER_GROUP, "suggest")
             .when(F.day("posted_date") % 5 == 0, "test").otherwise("train"))
    rows = T.with_doc_id(L.group_titles(_postings(spark, base_dir), title="title").withColumn("_text", text), ["_text"]).withColumn("split", split)
    groups, weights = R.learn_groups(rows.where(F.col("split") == "train"), "_text", "job_group")
    texts = rows.select(*T.DOC_ID, "_text").dropDuplicates(T.DOC_ID)
    found = R.predict_groups(texts, "_text", T.DOC_ID, groups, weights)
    return rows.join(found, T.DOC_ID).select(*KEY, "job_group", "split", "predicted_group", "confidence")


def posting_skill_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every skill that listings name anywhere, tagged in each stored posting whose description names it too."""
    skills = clean_lists(tables.job_skills(spark, base_dir)).select(F.explode("job_skills_list").alias("skill"))
    return tag_texts(_postings(spark, base_dir).select(*KEY), "description", skills, "skills_found")
