"""Fixed vocabularies the jobs rely on.

Every list here is an operator default; callers can pass their own.
"""

# Search terms of the job-search extract, in fetch order (term_idx 0..11).
SEARCH_TERMS = [
    "data analyst",
    "data scientist",
    "data engineer",
    "business analyst",
    "machine learning engineer",
    "analytics engineer",
    "data specialist",
    "research analyst",
    "business intelligence analyst",
    "data architect",
    "data warehouse engineer",
    "database administrator",
]

# Results requested per search page.
PAGE_SIZE = 100

# Allowed state names for the US-state filter: the 50 states plus District of Columbia.
US_STATES = [
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado", "Connecticut",
    "Delaware", "Florida", "Georgia", "Hawaii", "Idaho", "Illinois", "Indiana", "Iowa",
    "Kansas", "Kentucky", "Louisiana", "Maine", "Maryland", "Massachusetts", "Michigan",
    "Minnesota", "Mississippi", "Missouri", "Montana", "Nebraska", "Nevada", "New Hampshire",
    "New Jersey", "New Mexico", "New York", "North Carolina", "North Dakota", "Ohio",
    "Oklahoma", "Oregon", "Pennsylvania", "Rhode Island", "South Carolina", "South Dakota",
    "Tennessee", "Texas", "Utah", "Vermont", "Virginia", "Washington", "West Virginia",
    "Wisconsin", "Wyoming", "District of Columbia",
]

# Work-schedule codes of the search API and their names.
EMPLOYMENT_TYPES = {
    "1": "Full-Time",
    "2": "Part-Time",
    "3": "Shift Work",
    "4": "Intermittent",
    "5": "Job Share",
    "6": "On-Call",
}

# State placeholder for locations without a comma, and the city replacement for
# multi-location postings.
MULTIPLE_LOCATIONS = "Multiple Locations"
VARIOUS_CITIES = "Various Cities"

# Title rules: (substring of the lower-cased title, role group), first match wins.
TITLE_RULES = [
    ("data engineer", "Data Engineer"),
    ("data analyst", "Data Analyst"),
    ("data scientist", "Data Scientist"),
    ("machine learning engineer", "Machine Learning Engineer"),
    ("senior mls engineer, autonomous driving startup", "Machine Learning Engineer"),
    ("senior mlops engineer", "MLOps Engineer"),
    ("data architect", "Data Architect / Database"),
    ("senior database administrator", "Data Architect / Database"),
    ("manager, data loss prevention (dlp) engineer (symantec)", "Data Security Engineer"),
    ("principal associate, data loss prevention (dlp) engineer", "Data Security Engineer"),
]
OTHER_GROUP = "Other"

# Skill dictionary for description matching, in dictionary order, with its clusters.
SKILL_CLUSTERS = [
    ("programming", ["python", "r", "sql", "java"]),
    ("data tools", ["excel", "tableau", "power bi"]),
    ("cloud", ["aws", "azure", "snowflake", "spark", "databricks"]),
    ("analytics", ["data analysis", "statistics", "machine learning", "regression", "forecasting"]),
    ("business", ["data visualization", "reporting", "etl"]),
]
SKILL_DICTIONARY = [skill for _, skills in SKILL_CLUSTERS for skill in skills]
NO_CLUSTER = "none"

# Skills whose TF-IDF weight is tripled when ranking description keywords.
BOOSTED_SKILLS = ["python", "sql", "tableau", "power bi", "excel", "aws", "spark", "snowflake", "machine learning"]
BOOST_FACTOR = 3.0

# Headline skills flagged from free text: (output column, phrase).
HEADLINE_SKILLS = [
    ("python", "python"),
    ("sql", "sql"),
    ("aws", "aws"),
    ("machine_learning", "machine learning"),
]

# Seniority rules on the lower-cased title: (level, substrings), first match wins.
SENIORITY_RULES = [
    ("Senior", ["senior", "sr."]),
    ("Lead", ["lead", "principal", "staff", "supervisory"]),
    ("Junior", ["junior", "intern", "entry"]),
]
SENIORITY_DEFAULT = "Other"

# English stop words removed before TF-IDF.
STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "can", "for", "from", "has", "have",
    "in", "is", "it", "its", "may", "must", "not", "of", "on", "or", "our", "that", "the",
    "their", "this", "to", "up", "we", "where", "who", "will", "with", "you", "your",
]

# TF-IDF vocabulary size and keywords kept per description.
MAX_FEATURES = 1000
TOP_KEYWORDS = 10

# Text cells read as missing when loading CSV exports.
NULL_MARKERS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# Key of the stored postings table; the upsert keeps one row per key.
POSTING_KEY = ["title", "city", "state", "description", "posted_date"]

# Column order of the clean postings table.
POSTING_COLUMNS = [
    "role", "title", "city", "state", "description", "posted_date", "close_date",
    "job_grade", "salary_min", "salary_max", "employment_type", "is_remote",
]

# Raw columns read from each search item, in output order.
RAW_POSTING_COLUMNS = [
    "role", "title", "location", "description", "posted_text", "close_text",
    "job_grade", "salary_min", "salary_max", "schedule_code", "is_remote",
]

# Ordering columns that place every search item (fetch order within a run).
ITEM_ORDER = ["term_idx", "page_no", "pos"]
