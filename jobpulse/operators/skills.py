"""Operators over comma-separated skill lists: cleaning, mention counts, top-k, one-hot flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.text import split_clean_list, strip_whitespace
from jobpulse.operators.common import top_k, top_k_per_group


def clean_lists(skills: DataFrame, col: str = "job_skills", out: str = "job_skills_list") -> DataFrame:
    return skills.withColumn(out, split_clean_list(F.col(col)))


def mention_counts(with_lists: DataFrame, list_col: str = "job_skills_list") -> DataFrame:
    """Mentions per cleaned skill; a repeat inside one list counts again."""
    return (with_lists.select(F.explode(F.col(list_col)).alias("skill"))
            .groupBy("skill").agg(F.count(F.lit(1)).alias("mentions")))


def top_skills(with_lists: DataFrame, k: int = 10, list_col: str = "job_skills_list") -> DataFrame:
    return top_k(mention_counts(with_lists, list_col), "skill", "mentions", k).select("rank", "skill", "mentions")


def top_skill_names(top: DataFrame) -> Column:
    """The top skill names, in rank order, as one array-valued scalar subquery (at most k values).

    Subqueries may not sit inside higher-order functions, so attach this to a frame
    as a column first (see :func:`with_top_names`) and use that column.
    """
    ranked = top.agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "skill"))),
                                 lambda e: e["skill"]).alias("names"))
    return F.coalesce(ranked.scalar(), F.array().cast("array<string>"))


def with_top_names(df: DataFrame, top: DataFrame, name: str = "_top") -> DataFrame:
    return df.withColumn(name, top_skill_names(top))


def flags_for(list_col: Column, names: Column) -> Column:
    """One INT per name: 1 if the name is an element of the list, else 0."""
    return F.transform(names, lambda s: F.array_contains(list_col, s).cast("int"))


def encode(skills: DataFrame, k: int = 10, col: str = "job_skills", names: list[str] | None = None) -> DataFrame:
    """The skills job: cleaned list per row and flags for the k most-mentioned skills.

    Without ``names`` the top skills are found in the same plan (a scalar
    subquery); callers that already collected them pass them as literals.
    """
    with_lists = clean_lists(skills, col)
    if names is not None:
        named = with_lists.withColumn("_top", F.array(*[F.lit(n) for n in names]).cast("array<string>"))
    else:
        named = with_top_names(with_lists, top_skills(with_lists, k))
    return named.withColumn("skill_flags", flags_for(F.col("job_skills_list"), F.col("_top"))).drop("_top")


def one_hot_wide(encoded: DataFrame, names: list[str], prefix: str = "") -> DataFrame:
    """Expand ``skill_flags`` into one INT column per top skill, named after it, in rank order.

    A name that equals an existing column is refused rather than overwriting it.
    """
    taken = set(encoded.columns) - {"skill_flags"}
    cols = [prefix + n for n in names]
    clash = [c for c in cols if c in taken]
    if clash or len(set(cols)) != len(cols):
        raise ValueError(f"skill column names clash with existing columns: {clash}")
    flags = [F.col("skill_flags")[i].alias(c) for i, c in enumerate(cols)]
    return encoded.select(*[c for c in encoded.columns if c != "skill_flags"], *flags)


def collect_top_names(top: DataFrame) -> list[str]:
    """Bring the (at most k) top skill names to the driver, for naming columns."""
    return [r["skill"] for r in top.orderBy("rank").collect()]


def name_variants(skills: DataFrame, col: str = "job_skills") -> DataFrame:
    """Distinct raw spellings and total mentions behind each cleaned skill name."""
    pieces = skills.select(F.explode(F.split(F.col(col), ",", -1)).alias("raw"))
    named = pieces.withColumn("skill", F.lower(strip_whitespace(F.col("raw")))).where(F.col("skill") != "")
    return named.groupBy("skill").agg(F.count_distinct("raw").alias("variants"),
                                      F.count(F.lit(1)).alias("mentions"))


def prevalence(skills: DataFrame, terms=("sql", "python"), col: str = "job_skills") -> DataFrame:
    """Share of distinct skills rows listing each term, any of them, and all of them."""
    rows = clean_lists(skills.dropDuplicates(), col)
    lst = F.col("job_skills_list")
    has = [F.array_contains(lst, t) for t in terms]
    any_ = has[0]
    all_ = has[0]
    for h in has[1:]:
        any_ = any_ | h
        all_ = all_ & h
    labels = list(terms) + ["any", "all"]
    conds = has + [any_, all_]
    agg = rows.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(c).alias(f"_c{i}") for i, c in enumerate(conds)])
    stacked = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(label).alias("skill"), F.col(f"_c{i}").alias("postings"))
        for i, label in enumerate(labels)])).alias("s"))
    return stacked.select(F.col("s.skill").alias("skill"), F.col("s.postings").cast("bigint").alias("postings"),
                          (F.col("s.postings") / F.col("_rows")).alias("share"))


def listing_skill_sets(skills: DataFrame, col: str = "job_skills") -> DataFrame:
    """Distinct (posting_id, skill) pairs over all skills rows."""
    return (clean_lists(skills, col).select("posting_id", F.explode("job_skills_list").alias("skill"))
            .distinct())


def listing_skill_lists(skills: DataFrame, col: str = "job_skills") -> DataFrame:
    """The distinct skills of each posting_id over all its rows, as one list; ids without any skill are left out.

    Lists are moved whole, which takes a fraction of what a row for each skill would.
    """
    rows = clean_lists(skills, col).select("posting_id", F.array_distinct("job_skills_list").alias("named")).where(F.size("named") > 0)
    return rows.groupBy("posting_id").agg(F.array_distinct(F.flatten(F.collect_set("named"))).alias("named"))


def skill_by_group(listing_groups: DataFrame, skills: DataFrame, k: int = 10, group: str = "job_group") -> DataFrame:
    """Top k skills per group by listings naming them, with the share of the group's listings."""
    listings = listing_groups.select("posting_id", group).distinct()
    pairs = listing_skill_sets(skills).join(listings, "posting_id")
    counts = pairs.groupBy(group, "skill").agg(F.count(F.lit(1)).alias("postings"))
    sizes = listings.groupBy(group).agg(F.count(F.lit(1)).alias("group_postings"))
    ranked = top_k_per_group(counts, [group], "skill", "postings", k)
    return (ranked.join(sizes, group)
            .select(group, "rank", "skill", "postings", "group_postings",
                    (F.col("postings") / F.col("group_postings")).alias("share")))


def coverage(listings: DataFrame, skills: DataFrame) -> DataFrame:
    """Listings with and without skills rows, orphan skills ids and repeated skills rows.

    One aggregation over the union of ids, no join.
    """
    ids = (listings.select("posting_id", F.lit(1).alias("in_l"), F.lit(0).alias("in_s"), F.lit(0).alias("srows"))
           .unionByName(skills.select("posting_id", F.lit(0).alias("in_l"), F.lit(1).alias("in_s"),
                                      F.lit(1).alias("srows"))))
    per_id = ids.groupBy("posting_id").agg(F.max("in_l").alias("l"), F.max("in_s").alias("s"),
                                           F.sum("srows").alias("srows"))
    return per_id.agg(
        F.count_if(F.col("l") == 1).cast("bigint").alias("listings"),
        F.count_if((F.col("l") == 1) & (F.col("s") == 1)).cast("bigint").alias("with_skills"),
        F.count_if((F.col("l") == 1) & (F.col("s") == 0)).cast("bigint").alias("without_skills"),
        F.count_if((F.col("l") == 0) & (F.col("s") == 1)).cast("bigint").alias("orphan_ids"),
        F.coalesce(F.sum(F.when(F.col("s") == 1, F.col("srows") - 1)), F.lit(0)).cast("bigint")
        .alias("repeated_skill_rows"))


def frequent_sets(skills: DataFrame, least: float = 0.02) -> DataFrame:
    """Pairs and triples of skills that at least the share ``least`` of all listings name together.

    Listings are reduced to the numbers of skills that can reach the share, which are at most
    the mean list length over ``least``. Sets are counted where they are made, so no listing's skills
    pass through a shuffle more than once; triples grow only from pairs that reach the share. ``lift``
    compares a set's share with what independent skills would give.
    """
    total = skills.agg(F.count_distinct("posting_id")).scalar()
    rows = clean_lists(skills).select("posting_id", F.array_distinct("job_skills_list").alias("named"))

    def frequent(sets: DataFrame, *by: str) -> DataFrame:
        return sets.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= F.lit(least) * total)

    # rows are at least as many as listings, so no frequent skill is missed
    likely = frequent(rows.select(F.explode("named").alias("skill")), "skill")
    names = likely.agg(F.sort_array(F.collect_list("skill"))).scalar()
    numbers = F.transform(F.array_intersect("named", "names"), lambda skill: F.array_position("names", skill).cast("int"))
    baskets = (rows.withColumn("names", names).select("posting_id", numbers.alias("held"))
               .groupBy("posting_id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set("held")))).alias("rest")))

    def grown(sets: DataFrame, name: str) -> DataFrame:
        """Every set with each later skill of its listing added."""
        longer = sets.select("*", F.posexplode("rest").alias("_at", name))
        return longer.withColumn("rest", F.slice("rest", F.col("_at") + 2, F.size("rest"))).drop("_at")

    single = grown(baskets.select("rest"), "a")
    pairs = grown(single, "b")
    kept = frequent(pairs, "a", "b")
    triples = frequent(grown(pairs.join(F.broadcast(kept.select("a", "b")), ["a", "b"]), "c"), "a", "b", "c")
    held = single.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    sets = (kept.select(F.array("a", "b").alias("set"), "n").unionByName(triples.select(F.array("a", "b", "c").alias("set"), "n"))
            .withColumns({"names": names, "total": total, "each": held.agg(F.map_from_entries(F.collect_list(F.struct("a", "n")))).scalar()}))
    share = F.col("n") / F.col("total")
    chance = F.aggregate("set", F.lit(1.0), lambda so_far, k: so_far * F.element_at("each", k) / F.col("total"))
    return sets.select(
        F.array_join(F.transform("set", lambda k: F.element_at("names", k)), ",").alias("skills"), F.size("set").alias("size"),
        F.col("n").alias("listings"), share.alias("share"), (share / chance).alias("lift"))


def heavy_hitters(with_lists: DataFrame, k: int = 10, tracked: int = 10000,
                  list_col: str = "job_skills_list") -> DataFrame:
    """Estimated top-k skills by mentions, from a frequency sketch that tracks at most ``tracked`` names.

    Sketches are built per partition and merged, so no task holds every distinct name.
    An estimate is off by at most about 3.5 / ``tracked`` of all mentions. More than k
    names are taken from the sketch, so that equal estimates are ranked by name.
    """
    mentions = with_lists.select(F.explode(F.col(list_col)).alias("skill"))
    found = mentions.agg(F.expr(f"approx_top_k(skill, {min(10 * k, tracked)}, {tracked})").alias("found"))
    estimates = found.select(F.inline("found").alias("skill", "est_mentions"))
    return top_k(estimates, "skill", "est_mentions", k).select("rank", "skill", "est_mentions")
