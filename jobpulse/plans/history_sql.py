"""Reference SQL (DuckDB dialect) stating what the stored-postings reports return."""

from jobpulse import defaults
from jobpulse.plans.listings_sql import _quote, _strip, _title_case

KEY = ", ".join(defaults.POSTING_KEY)

HISTORY_ROLE_SHARE = f"""
WITH g AS (SELECT {_title_case("title")} AS job_group FROM posting_history)
SELECT job_group, count(*)::BIGINT AS postings, count(*) / sum(count(*)) OVER () AS share FROM g GROUP BY 1
"""

GEO_COUNTS = """
SELECT CASE grouping(state, city) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END::INT AS level, state, city,
       count(*)::BIGINT AS postings
FROM posting_history GROUP BY ROLLUP (state, city)
"""

GRADE_MIX = """
SELECT job_grade, count(*)::BIGINT AS postings, count(*) / sum(count(*)) OVER () AS share
FROM posting_history GROUP BY job_grade
"""

EMPLOYMENT_TYPE_MIX = """
SELECT role, employment_type, count(*)::BIGINT AS postings,
       count(*) / sum(count(*)) OVER (PARTITION BY role) AS share
FROM posting_history GROUP BY role, employment_type
"""

REMOTE_SHARE_BY_ROLE = """
SELECT role, count(*)::BIGINT AS postings, count_if(is_remote)::BIGINT AS remote, count_if(is_remote) / count(*) AS share
FROM posting_history GROUP BY role
"""

POSTING_TREND = """
SELECT date_trunc('month', posted_date)::DATE AS month, role, count(*)::BIGINT AS postings
FROM posting_history WHERE posted_date IS NOT NULL GROUP BY 1, 2
"""


def _decimal(col: str) -> str:
    s = _strip(col)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST({s} AS DOUBLE) END"


_MIDS = f"SELECT *, ({_decimal('salary_min')} + {_decimal('salary_max')}) / 2.0 AS mid FROM posting_history"


def _salary(by: str) -> str:
    return f"""
SELECT {by}, count(*)::BIGINT AS n, min(mid) AS min_mid, quantile_cont(mid, 0.25) AS p25,
       quantile_cont(mid, 0.5) AS median, quantile_cont(mid, 0.75) AS p75, max(mid) AS max_mid
FROM ({_MIDS}) WHERE mid IS NOT NULL GROUP BY {by}
"""


SALARY_DISTRIBUTION = _salary("role")
SALARY_BY_STATE = _salary("state")

_WORD = r"[\p{L}\p{N}_]"
_NOT_WORD = r"[^\p{L}\p{N}_]"


def _has(phrase: str, text: str = "lower(coalesce(description, ''))") -> str:
    return f"regexp_matches({text}, '(^|{_NOT_WORD}){phrase}({_NOT_WORD}|$)')"


_FOUND = ("list_filter([" + ", ".join(f"CASE WHEN {_has(s)} THEN {_quote(s)} END" for s in defaults.SKILL_DICTIONARY)
          + "], lambda x: x IS NOT NULL)")

DESCRIPTION_SKILL_MATCH = f"SELECT {KEY}, {_FOUND} AS skills_found FROM posting_history"

KEYWORD_FLAGS = (f"SELECT {KEY}, "
                 + ", ".join(f"{_has(p)}::INT AS {n}" for n, p in defaults.HEADLINE_SKILLS)
                 + " FROM posting_history")

_DICT = ", ".join(f"({i}, {_quote(s)})" for i, s in enumerate(defaults.SKILL_DICTIONARY, start=1))

SKILL_DICTIONARY_COUNTS = f"""
WITH d(dict_order, skill) AS (VALUES {_DICT}),
f AS (SELECT unnest({_FOUND}) AS skill FROM posting_history),
h AS (SELECT skill, count(*) AS c FROM f GROUP BY skill),
n AS (SELECT count(*) AS total FROM posting_history)
SELECT d.dict_order::INT AS dict_order, d.skill, coalesce(h.c, 0)::BIGINT AS postings,
       CASE WHEN n.total > 0 THEN coalesce(h.c, 0) / n.total END AS share
FROM d LEFT JOIN h USING (skill) CROSS JOIN n
"""

DICTIONARY_SKILLS_BY_ROLE = f"""
WITH d(dict_order, skill) AS (VALUES {_DICT}),
f AS (SELECT role, unnest({_FOUND}) AS skill FROM posting_history),
c AS (SELECT role, skill, count(*) AS postings FROM f GROUP BY 1, 2),
s AS (SELECT role, count(*) AS role_postings FROM posting_history GROUP BY 1)
SELECT role, skill, row_number() OVER (PARTITION BY role ORDER BY postings DESC, dict_order)::INT AS rank,
       postings::BIGINT AS postings, role_postings::BIGINT AS role_postings, postings / role_postings AS share
FROM c JOIN s USING (role) JOIN d USING (skill)
"""


def _seniority() -> str:
    whens = " ".join(f"WHEN contains(lower(title), {_quote(sub)}) THEN {_quote(level)}"
                     for level, subs in defaults.SENIORITY_RULES for sub in subs)
    return f"CASE {whens} ELSE {_quote(defaults.SENIORITY_DEFAULT)} END"


def _clusters() -> str:
    parts = ", ".join(
        f"CASE WHEN list_has_any(found, [{', '.join(_quote(s) for s in skills)}]) THEN {_quote(name)} END"
        for name, skills in defaults.SKILL_CLUSTERS)
    return f"list_filter([{parts}], lambda x: x IS NOT NULL)"


SLICE_CUBE = f"""
WITH b AS (SELECT row_number() OVER () AS pid, {_seniority()} AS seniority, state, {_FOUND} AS found
           FROM posting_history),
c AS (SELECT pid, seniority, state, {_clusters()} AS cl FROM b),
e AS (SELECT pid, seniority, state, unnest(CASE WHEN len(cl) = 0 THEN ['none'] ELSE cl END) AS skill_cluster FROM c)
SELECT grouping(seniority, state, skill_cluster)::INT AS grouping_id, seniority, state, skill_cluster,
       count(DISTINCT pid)::BIGINT AS postings
FROM e GROUP BY CUBE (seniority, state, skill_cluster)
"""

_STOP = ", ".join(_quote(s) for s in defaults.STOP_WORDS)

_TOKENS = f"""
docs AS (SELECT {KEY} FROM posting_history),
toks AS (SELECT {KEY}, unnest(regexp_extract_all(lower(coalesce(description, '')), '{_WORD}+')) AS term FROM docs),
counts AS (SELECT {KEY}, term, count(*) AS n FROM toks WHERE length(term) >= 2 AND term NOT IN ({_STOP})
           GROUP BY ALL)
"""

DESCRIPTION_TOKENS = f"WITH {_TOKENS} SELECT {KEY}, term, n::BIGINT AS n FROM counts"

_VOCAB = """
vocab AS (SELECT row_number() OVER (ORDER BY total DESC, term)::INT AS rank, term, total, doc_freq
          FROM (SELECT term, sum(n)::BIGINT AS total, count(*)::BIGINT AS doc_freq FROM counts GROUP BY term)
          ORDER BY total DESC, term LIMIT 1000)
"""

TFIDF_VOCABULARY = f"WITH {_TOKENS}, {_VOCAB} SELECT * FROM vocab"

_WEIGHTS = """
nd AS (SELECT count(*) AS n_docs FROM posting_history),
raw AS (SELECT c.*, c.n * (ln((1 + nd.n_docs) / (1 + v.doc_freq)) + 1) AS raw
        FROM counts c JOIN vocab v USING (term) CROSS JOIN nd),
w AS (SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY title, city, state, description, posted_date)) AS weight
      FROM raw)
"""

TFIDF_WEIGHTS = f"WITH {_TOKENS}, {_VOCAB}, {_WEIGHTS} SELECT {KEY}, term, weight FROM w"

_BOOST = ", ".join(_quote(s) for s in defaults.BOOSTED_SKILLS)

_KEYWORDS = f"""
s AS (SELECT *, round(CASE WHEN term IN ({_BOOST}) THEN weight * 3 ELSE weight END, 9) AS score FROM w),
r AS (SELECT *, row_number() OVER (PARTITION BY title, city, state, description, posted_date
                                   ORDER BY score DESC, term) AS rk FROM s WHERE score > 0),
k AS (SELECT {KEY}, list(term ORDER BY rk) AS top_keywords FROM r WHERE rk <= 10 GROUP BY ALL)
"""

DESCRIPTION_TOP_KEYWORDS = f"""
WITH {_TOKENS}, {_VOCAB}, {_WEIGHTS}, {_KEYWORDS}
SELECT d.title, d.city, d.state, d.description, d.posted_date, coalesce(k.top_keywords, []::VARCHAR[]) AS top_keywords
FROM docs d LEFT JOIN k ON d.title IS NOT DISTINCT FROM k.title AND d.city IS NOT DISTINCT FROM k.city
  AND d.state IS NOT DISTINCT FROM k.state AND d.description IS NOT DISTINCT FROM k.description
  AND d.posted_date IS NOT DISTINCT FROM k.posted_date
"""

TOP_KEYWORD_FREQUENCY = f"""
WITH {_TOKENS}, {_VOCAB}, {_WEIGHTS}, {_KEYWORDS}
SELECT term, count(*)::BIGINT AS postings, term IN ({_BOOST}) AS is_listed_skill
FROM (SELECT unnest(top_keywords) AS term FROM k) GROUP BY term
"""

POSTING_CLOSE_WINDOW = """
WITH d AS (SELECT role, datediff('day', posted_date, close_date) AS days FROM posting_history
           WHERE posted_date IS NOT NULL AND close_date IS NOT NULL)
SELECT role, count_if(days >= 0)::BIGINT AS postings, quantile_cont(days, 0.5) FILTER (WHERE days >= 0) AS median_days,
       count_if(days BETWEEN 0 AND 14)::BIGINT AS within_14_days,
       count_if(days BETWEEN 0 AND 14) / nullif(count_if(days >= 0), 0) AS share_within_14_days,
       count_if(days < 0)::BIGINT AS closed_before_posted
FROM d GROUP BY role
"""

OPEN_POSTINGS_DAILY = """
WITH o AS (SELECT role, posted_date, close_date, least(close_date, (SELECT max(posted_date) FROM posting_history)) AS until
           FROM posting_history WHERE close_date >= posted_date),
d AS (SELECT role, posted_date, close_date, unnest(generate_series(posted_date, until, INTERVAL 1 DAY))::DATE AS day FROM o)
SELECT day, role, count(*)::BIGINT AS open_postings, count_if(posted_date = day)::BIGINT AS opening,
       count_if(close_date = day)::BIGINT AS closing
FROM d GROUP BY day, role
"""

SALARY_TREND_MONTHLY = f"""
SELECT date_trunc('month', posted_date)::DATE AS month, role, count(*)::BIGINT AS n,
       quantile_cont(mid, 0.5) AS median_mid, avg(mid) AS mean_mid
FROM ({_MIDS}) WHERE mid IS NOT NULL AND posted_date IS NOT NULL GROUP BY 1, 2
"""
