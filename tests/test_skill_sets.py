"""Frequent skill sets on made-up listings: exact counts, and no list passing through more than one shuffle."""

import re
from itertools import combinations

from jobpulse.operators.skills import frequent_sets, listing_skill_lists


def test_sets_equal_a_plain_count(spark):
    lists = {k: [f"s{j}" for j in range(9) if (k * 7 + j * j) % (j + 2) < 2] for k in range(60)}
    rows = [(k, ", ".join(v)) for k, v in lists.items()] + [(k, "S1,s8 , s1") for k in range(0, 60, 5)] + [(99, None)]
    for k in range(0, 60, 5):
        lists[k] = {*lists[k], "s1", "s8"}
    want = {}
    for size in (2, 3):
        for names in combinations([f"s{j}" for j in range(9)], size):
            n = sum(set(names) <= set(v) for v in lists.values())
            if n >= 0.2 * 61:
                want[",".join(names)] = (size, n)
    found = frequent_sets(spark.createDataFrame(rows, "posting_id long, job_skills string"), 0.2)
    assert {r.skills: (r.size, r.listings) for r in found.collect()} == want and {s for s, _ in want.values()} == {2, 3}


def test_pairs_are_counted_before_they_are_shuffled(spark):
    rows = spark.createDataFrame([(1, "a,b,c"), (2, "a,b")], "posting_id long, job_skills string")
    plan = frequent_sets(rows)._jdf.queryExecution().executedPlan().toString()
    lines = [line for line in plan.splitlines() if re.search(r"[A-Za-z]", line)]
    below = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert below and all("Aggregate(" in line for line in below) and "SortMergeJoin" not in plan


def test_a_listing_has_one_list_that_moves_whole(spark):
    rows = spark.createDataFrame([(1, "A, b,a"), (1, "c,B"), (2, " ,"), (3, None), (4, "d")], "posting_id long, job_skills string")
    found = listing_skill_lists(rows)
    assert sorted((r.posting_id, sorted(r.named)) for r in found.collect()) == [(1, ["a", "b", "c"]), (4, ["d"])]
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
