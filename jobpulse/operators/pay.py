"""What each feature of a posting adds to its yearly pay, with all the others held equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse import defaults
from jobpulse.operators.history import salary_midpoints, with_skills_found
from jobpulse.operators.ingest import derived_state

EFFECTS_SCHEMA = "kind STRING, name STRING, postings BIGINT, effect DOUBLE"


def with_pay_features(postings: DataFrame) -> DataFrame:
    """Postings with a salary midpoint ``mid`` and the sorted ``features`` that may explain it:
    the role, an allowed state, the pay plan and every dictionary skill named."""
    def feature(kind, name):
        return F.struct(F.lit(kind).alias("kind"), name.alias("name"))

    state = derived_state(F.col("location"))
    own = F.array(
        F.when(F.col("role").isNotNull(), feature("role", F.col("role"))),
        F.when(state.isin(defaults.US_STATES), feature("state", state)),
        F.when(F.col("job_grade").isNotNull(), feature("grade", F.col("job_grade"))))
    skills = F.transform("skills_found", lambda name: feature("skill", name))
    return with_skills_found(salary_midpoints(postings)).select(
        "mid", F.array_sort(F.concat(F.array_compact(own), skills)).alias("features"))


def effects(paid: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Base pay and the effect of every feature, by least squares with ``penalty`` on the squared effects.

    ``paid`` has the columns of :func:`with_pay_features`. Postings with the same features are
    summed first; then Spark counts how often two features meet. Features are the values of short
    lists (roles, states, pay plans, dictionary skills), so only those counts, never rows,
    reach the place where the equations are solved. Without postings there are no effects.
    """
    spark = paid.sparkSession
    alike = paid.groupBy("features").agg(F.count(F.lit(1)).alias("n"), F.sum("mid").alias("pay"))
    # the base is a feature that every posting has; a pair is counted from its earlier feature
    base = F.struct(F.lit("base").alias("kind"), F.lit("").alias("name"))
    listed = alike.select("n", "pay", F.concat(F.array(base), "features").alias("all"))
    met = (listed.select("n", "pay", "all", F.posexplode("all").alias("at", "a"))
           .select("n", "pay", "a", F.explode(F.expr("slice(all, at + 1, size(all))")).alias("b"))
           .groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("pay").alias("pay")).collect())
    own = {tuple(r.a): r for r in met if r.a == r.b}
    if not own:
        return spark.createDataFrame([], EFFECTS_SCHEMA)
    total = own.pop(("base", ""))
    names = sorted(own)
    place = {name: k for k, name in enumerate(names)}
    counts = np.array([own[name].n for name in names], float)
    mean = total.pay / total.n
    together = np.zeros((len(names), len(names)))
    for r in met:
        if tuple(r.a) in place:
            i, j = place[tuple(r.a)], place[tuple(r.b)]
            together[i, j] = together[j, i] = r.n
    # centred on the means, so that the base carries no penalty
    centred = together - np.outer(counts, counts) / total.n
    pay = np.array([own[name].pay for name in names]) - counts * mean
    found = np.linalg.solve(centred + penalty * np.eye(len(names)), pay)
    rows = [("base", "", total.n, float(mean - counts @ found / total.n))]
    rows += [(*name, own[name].n, float(effect)) for name, effect in zip(names, found)]
    return spark.createDataFrame(rows, EFFECTS_SCHEMA)
