"""Reference SQL (DuckDB dialect) stating what the listing and skills jobs return.

Tests run these over the same tables, registered as views under their names, and
compare the results with the Spark jobs.
"""

from jobpulse import defaults


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _title_case(col: str) -> str:
    whens = " ".join(f"WHEN contains(lower({col}), {_quote(s)}) THEN {_quote(g)}" for s, g in defaults.TITLE_RULES)
    return f"CASE {whens} ELSE 'Other' END"


def _rule_case(col: str) -> str:
    whens = " ".join(f"WHEN contains(lower({col}), {_quote(s)}) THEN {i}"
                     for i, (s, _) in enumerate(defaults.TITLE_RULES, start=1))
    return f"CASE {whens} ELSE 0 END"


# Characters Python's str.strip() removes, as an RE2 class.
WS = (r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


TITLE_GROUP = _title_case("job_title")

# Cleaned skill list of a job_skills row.
SKILL_LIST = (f"list_filter(list_transform(string_split(coalesce(job_skills, ''), ','), "
              f"lambda p: lower({_strip('p')})), lambda p: p <> '')")

LISTING_DATE = ("CASE WHEN last_processed_time IS NULL OR last_processed_time IN ('NA', '') THEN NULL "
                "ELSE CAST(try_strptime(regexp_extract(last_processed_time, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), "
                "'%Y-%m-%d') AS DATE) END")

ROLE_SHARE = f"""
WITH g AS (SELECT {TITLE_GROUP} AS job_group FROM job_postings)
SELECT job_group, count(*)::BIGINT AS postings, count(*) / sum(count(*)) OVER () AS share
FROM g GROUP BY job_group
"""

JOB_TITLE_GROUPING = f"""
SELECT posting_id, job_link, job_title, company, job_location, first_seen, search_country, job_level,
       job_type, {TITLE_GROUP} AS job_group, {LISTING_DATE} AS last_processed_time
FROM job_postings
"""

TITLE_VALUE_COUNTS = """
SELECT job_title, count(*)::BIGINT AS n FROM job_postings WHERE job_title IS NOT NULL GROUP BY job_title
"""

TOP_TITLES = f"""
SELECT row_number() OVER (ORDER BY n DESC, job_title)::INT AS rank, job_title, n
FROM ({TITLE_VALUE_COUNTS}) ORDER BY n DESC, job_title LIMIT 20
"""

TITLE_RULE_HITS = f"""
WITH rules(rule_no, substring, job_group) AS (VALUES (0, NULL, 'Other'),
  {", ".join(f"({i}, {_quote(s)}, {_quote(g)})" for i, (s, g) in enumerate(defaults.TITLE_RULES, start=1))}),
hits AS (SELECT {_rule_case("job_title")} AS rule_no, count(*) AS rows FROM job_postings GROUP BY 1)
SELECT r.rule_no::INT AS rule_no, r.substring, r.job_group, coalesce(h.rows, 0)::BIGINT AS rows
FROM rules r LEFT JOIN hits h USING (rule_no)
"""

LISTING_TREND_BY_GROUP = f"""
WITH g AS (SELECT {TITLE_GROUP} AS job_group, {LISTING_DATE} AS d FROM job_postings)
SELECT date_trunc('month', d)::DATE AS month, job_group, count(*)::BIGINT AS postings
FROM g WHERE d IS NOT NULL GROUP BY 1, 2
"""

LISTING_PREVIEW = "SELECT * FROM job_postings ORDER BY posting_id LIMIT 5"

ROW_NUMBERING = """
SELECT row_number() OVER (ORDER BY posting_id)::BIGINT AS row_id, posting_id, job_link FROM job_postings
"""

# Processing instant: text without an offset counts as UTC.
_INSTANT = ("try_cast(CASE WHEN regexp_matches(last_processed_time, '([+-][0-9]{2}(:?[0-9]{2})?|Z)$') "
            "THEN last_processed_time ELSE last_processed_time || '+00:00' END AS TIMESTAMPTZ)")

LISTING_RESCRAPE_LATEST = f"""
SELECT job_link, posting_id, job_title, company, job_location, first_seen, last_processed_time,
       search_country, job_level, job_type
FROM (SELECT *, row_number() OVER (PARTITION BY job_link
        ORDER BY {_INSTANT} DESC NULLS LAST, posting_id DESC) AS rn FROM job_postings)
WHERE rn = 1
"""

COMPANY_TOP_HIRING = f"""
WITH named AS (SELECT company, job_link, job_title, {TITLE_GROUP} AS job_group FROM job_postings
               WHERE company IS NOT NULL),
per AS (SELECT company, count(DISTINCT job_link)::BIGINT AS listings FROM named GROUP BY company),
top AS (SELECT row_number() OVER (ORDER BY listings DESC, company)::INT AS rank, company, listings
        FROM per ORDER BY listings DESC, company LIMIT 20),
mix AS (SELECT company, job_group, count(*) AS n FROM (SELECT DISTINCT company, job_link, job_title, job_group
        FROM named) GROUP BY 1, 2),
lead AS (SELECT company, job_group AS top_group FROM (SELECT *, row_number() OVER (PARTITION BY company
         ORDER BY n DESC, job_group) AS rn FROM mix) WHERE rn = 1)
SELECT t.rank, t.company, t.listings, l.top_group FROM top t LEFT JOIN lead l USING (company)
"""

SKILL_MENTION_COUNTS = f"""
SELECT skill, count(*)::BIGINT AS mentions
FROM (SELECT unnest({SKILL_LIST}) AS skill FROM job_skills) GROUP BY skill
"""

TOP_SKILLS = f"""
SELECT row_number() OVER (ORDER BY mentions DESC, skill)::INT AS rank, skill, mentions
FROM ({SKILL_MENTION_COUNTS}) ORDER BY mentions DESC, skill LIMIT 10
"""

SKILL_NAME_VARIANTS = f"""
WITH pieces AS (SELECT unnest(string_split(job_skills, ',')) AS raw FROM job_skills WHERE job_skills IS NOT NULL),
named AS (SELECT raw, lower({_strip('raw')}) AS skill FROM pieces)
SELECT skill, count(DISTINCT raw)::BIGINT AS variants, count(*)::BIGINT AS mentions
FROM named WHERE skill <> '' GROUP BY skill
"""

SKILL_PREVALENCE = f"""
WITH rows AS (SELECT {SKILL_LIST} AS l FROM (SELECT DISTINCT posting_id, job_skills FROM job_skills)),
c AS (SELECT count(*) AS n,
             count_if(list_contains(l, 'sql')) AS s, count_if(list_contains(l, 'python')) AS p,
             count_if(list_contains(l, 'sql') OR list_contains(l, 'python')) AS a,
             count_if(list_contains(l, 'sql') AND list_contains(l, 'python')) AS b FROM rows)
SELECT 'sql' AS skill, s::BIGINT AS postings, s / n AS share FROM c UNION ALL
SELECT 'python', p::BIGINT, p / n FROM c UNION ALL
SELECT 'any', a::BIGINT, a / n FROM c UNION ALL
SELECT 'all', b::BIGINT, b / n FROM c
"""

JOB_SKILLS_ENCODING = f"""
WITH top AS (SELECT list(skill ORDER BY rank) AS names FROM ({TOP_SKILLS})),
rows AS (SELECT posting_id, job_skills, {SKILL_LIST} AS job_skills_list FROM job_skills)
SELECT posting_id, job_skills, job_skills_list,
       list_transform(names, lambda s: list_contains(job_skills_list, s)::INT) AS skill_flags
FROM rows, top
"""

SKILL_BY_ROLE = f"""
WITH listings AS (SELECT DISTINCT posting_id, {TITLE_GROUP} AS job_group FROM job_postings),
pairs AS (SELECT DISTINCT posting_id, unnest({SKILL_LIST}) AS skill FROM job_skills),
counts AS (SELECT job_group, skill, count(*) AS postings FROM pairs JOIN listings USING (posting_id) GROUP BY 1, 2),
sizes AS (SELECT job_group, count(*) AS group_postings FROM listings GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY job_group ORDER BY postings DESC, skill) AS rank FROM counts)
SELECT job_group, rank::INT AS rank, skill, postings::BIGINT AS postings, group_postings::BIGINT AS group_postings,
       postings / group_postings AS share
FROM ranked JOIN sizes USING (job_group) WHERE rank <= 10
"""

FREQUENT_SKILL_SETS = f"""
WITH b AS (SELECT DISTINCT posting_id, unnest({SKILL_LIST}) AS skill FROM job_skills),
t AS (SELECT count(DISTINCT posting_id) AS total FROM job_skills),
one AS (SELECT skill, count(*) / any_value(total) AS share FROM b CROSS JOIN t GROUP BY skill),
f AS (SELECT posting_id, skill, share FROM b JOIN one USING (skill) WHERE share >= 0.02),
sets AS (SELECT x.skill || ',' || y.skill AS skills, 2 AS size, x.share * y.share AS chance
         FROM f x JOIN f y ON x.posting_id = y.posting_id AND x.skill < y.skill
         UNION ALL
         SELECT x.skill || ',' || y.skill || ',' || z.skill, 3, x.share * y.share * z.share
         FROM f x JOIN f y ON x.posting_id = y.posting_id AND x.skill < y.skill
         JOIN f z ON x.posting_id = z.posting_id AND y.skill < z.skill)
SELECT skills, size::INT AS size, count(*)::BIGINT AS listings, count(*) / any_value(total) AS share,
       count(*) / any_value(total) / any_value(chance) AS lift
FROM sets CROSS JOIN t GROUP BY skills, size HAVING count(*) >= 0.02 * any_value(total)
"""

SKILLS_LISTING_COVERAGE = """
WITH l AS (SELECT DISTINCT posting_id FROM job_postings), s AS (SELECT DISTINCT posting_id FROM job_skills)
SELECT (SELECT count(*) FROM l)::BIGINT AS listings,
       (SELECT count(*) FROM l JOIN s USING (posting_id))::BIGINT AS with_skills,
       (SELECT count(*) FROM l ANTI JOIN s USING (posting_id))::BIGINT AS without_skills,
       (SELECT count(*) FROM s ANTI JOIN l USING (posting_id))::BIGINT AS orphan_ids,
       ((SELECT count(*) FROM job_skills) - (SELECT count(*) FROM s))::BIGINT AS repeated_skill_rows
"""

SKILL_TREND_MONTHLY = f"""
WITH months AS (SELECT posting_id, date_trunc('month', min(try_strptime(regexp_extract(first_seen,
                  '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d')))::DATE AS month
                FROM job_postings GROUP BY posting_id),
m AS (SELECT * FROM months WHERE month IS NOT NULL),
top AS (SELECT skill FROM ({TOP_SKILLS})),
pairs AS (SELECT DISTINCT posting_id, unnest({SKILL_LIST}) AS skill FROM job_skills),
hits AS (SELECT month, skill, count(*) AS listings FROM pairs JOIN m USING (posting_id)
         WHERE skill IN (SELECT skill FROM top) GROUP BY 1, 2),
sizes AS (SELECT month, count(*) AS month_listings FROM m GROUP BY 1)
SELECT s.month, t.skill, coalesce(h.listings, 0)::BIGINT AS listings, s.month_listings::BIGINT AS month_listings,
       coalesce(h.listings, 0) / s.month_listings AS share
FROM sizes s CROSS JOIN top t LEFT JOIN hits h ON h.month = s.month AND h.skill = t.skill
"""

POSTINGS_SKILLS_FEATURES = f"""
WITH top AS (SELECT list(skill ORDER BY rank) AS names FROM ({TOP_SKILLS})),
per_id AS (SELECT posting_id, any_value({SKILL_LIST}) AS l FROM job_skills GROUP BY posting_id),
j AS (SELECT p.posting_id, p.job_title, {TITLE_GROUP} AS job_group, {LISTING_DATE} AS last_processed_time,
             coalesce(s.l, []::VARCHAR[]) AS l
      FROM job_postings p LEFT JOIN per_id s USING (posting_id))
SELECT posting_id, job_title, job_group, last_processed_time, l AS job_skills_list,
       list_transform(names, lambda x: list_contains(l, x)::INT) AS skill_flags
FROM j, top
"""

_LISTING_TEXT = ["job_link", "job_title", "company", "job_location", "first_seen", "last_processed_time",
                 "search_country", "job_level", "job_type"]
_MARKERS = ", ".join(_quote(m) for m in defaults.NULL_MARKERS)

LISTING_CSV_LOAD = ("SELECT posting_id, "
                    + ", ".join(f"CASE WHEN {c} IN ({_MARKERS}) THEN NULL ELSE {c} END AS {c}" for c in _LISTING_TEXT)
                    + " FROM job_postings")

BI_EXTRACT = f"""
SELECT posting_id, job_link, job_title, company, job_location, first_seen, search_country, job_level, job_type,
       {TITLE_GROUP} AS job_group, strftime({LISTING_DATE}, '%Y-%m-%d') AS last_processed_time
FROM job_postings
"""

COMPANY_SKILL_DEMAND = f"""
WITH per AS (SELECT company, count(DISTINCT job_link) AS links FROM job_postings WHERE company IS NOT NULL
             GROUP BY company),
top AS (SELECT company, row_number() OVER (ORDER BY links DESC, company)::INT AS company_rank FROM per
        ORDER BY links DESC, company LIMIT 20),
ids AS (SELECT DISTINCT p.company, p.posting_id, t.company_rank FROM job_postings p JOIN top t USING (company)),
sizes AS (SELECT company, count(*) AS company_postings FROM ids GROUP BY company),
pairs AS (SELECT DISTINCT posting_id, unnest({SKILL_LIST}) AS skill FROM job_skills),
counts AS (SELECT company_rank, company, skill, count(*) AS postings FROM pairs JOIN ids USING (posting_id)
           GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY company ORDER BY postings DESC, skill)::INT AS rank FROM counts)
SELECT company_rank, company, rank, skill, postings::BIGINT AS postings, company_postings::BIGINT AS company_postings,
       postings / company_postings AS share
FROM ranked JOIN sizes USING (company) WHERE rank <= 10
"""

# Without the keys, which are any lasting numbers.
LISTING_STAR = f"""
WITH named AS (SELECT posting_id, list_sort(list_distinct(flatten(list({SKILL_LIST})))) AS skills FROM job_skills GROUP BY posting_id),
listings AS (SELECT DISTINCT posting_id, job_title, {TITLE_GROUP} AS job_group, first_seen, company, job_location FROM job_postings)
SELECT posting_id, job_title, job_group, first_seen, company, job_location, coalesce(skills, []) AS skills
FROM listings LEFT JOIN named USING (posting_id)
"""
