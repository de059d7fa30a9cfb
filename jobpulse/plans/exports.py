"""Loads, extracts and publishing: CSV round trips, dashboard extracts, catalog tables,
the stored postings table, and profiles of the input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.operators import listings as L
from jobpulse.operators import skills as S
from jobpulse.session import checkpoint_root, work_dir
from jobpulse.sources import catalog, csv_io, store, tables

INPUTS = ["api_pages", "posting_history", "job_postings", "job_skills"]


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column count of each input table."""
    found = {t: tables.stored_table(spark, base_dir, t) for t in INPUTS}
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(t).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))
             for t, df in found.items()]
    return reduce(DataFrame.unionByName, parts)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, position, type and non-null count of every column of every input table."""
    parts = []
    for t in INPUTS:
        df = tables.stored_table(spark, base_dir, t)
        counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
        entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                            F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f.name).alias("non_null"))
                   for i, f in enumerate(df.schema.fields, start=1)]
        parts.append(counts.select(F.lit(t).alias("table_name"), F.explode(F.array(*entries)).alias("e")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "e.column_name", F.col("e.position").cast("int").alias("position"),
                      "e.data_type", F.col("e.non_null").cast("bigint").alias("non_null"))


def listing_csv_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Round-trip the listings through a CSV export and load it back.

    The export is read with a declared schema, the usual missing-value markers
    become null, and the CSV is converted once to a Parquet copy for later use.
    """
    path = work_dir(spark, "listings-csv")
    csv_io.write_csv(tables.job_postings(spark, base_dir), f"{path}/csv")
    loaded = csv_io.csv_to_parquet(spark, f"{path}/csv", tables.LISTINGS_SCHEMA, f"{path}/parquet")
    return csv_io.null_markers(loaded)


def skills_csv_job(spark: SparkSession, base_dir: str, extract_dir: str | None = None) -> DataFrame:
    """The skills job on files: load a CSV export of the skills, encode it and write the flat extract.

    Missing-value markers load as null. The extract has the skill list as JSON text and one
    0/1 column per top skill, named after it; it replaces the one in ``extract_dir`` (a new
    folder if not given). Returns the extract as read back, flags in one array.
    """
    path = work_dir(spark, "skills-csv")
    csv_io.write_csv(tables.job_skills(spark, base_dir), f"{path}/csv")
    loaded = csv_io.null_markers(csv_io.csv_to_parquet(
        spark, f"{path}/csv", "posting_id BIGINT, job_skills STRING", f"{path}/parquet"))
    names = S.collect_top_names(S.top_skills(S.clean_lists(loaded), 10))
    wide = S.one_hot_wide(S.encode(loaded, names=names), names).withColumn("job_skills_list", F.to_json("job_skills_list"))
    extract = extract_dir or f"{path}/extract"
    csv_io.write_csv(wide, extract)
    flags = [f"flag_{k}" for k in range(len(names))]
    back = csv_io.read_csv(spark, extract, ", ".join(
        ["posting_id BIGINT, job_skills STRING, job_skills_list STRING", *[f"{flag} INT" for flag in flags]]))
    return back.select("posting_id", "job_skills", F.from_json("job_skills_list", "array<string>").alias("job_skills_list"),
                       F.array(*flags).cast("array<int>").alias("skill_flags"))


def _skills_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    skills = tables.job_skills(spark, base_dir)
    names = S.collect_top_names(S.top_skills(S.clean_lists(skills), 10))
    return S.one_hot_wide(S.encode(skills, 10, names=names), names)


def bi_extract(spark: SparkSession, base_dir: str, extract_dir: str | None = None) -> DataFrame:
    """Flat dashboard extracts: grouped listings, and encoded skills with lists as JSON text.

    Missing values are written as ``\\N``, empty texts as they are. They go to ``jobs`` and ``skills`` below ``extract_dir`` (a new folder if not given) and
    replace earlier ones. Returns the listings extract as read back from its files.
    """
    path = extract_dir or work_dir(spark, "bi-extract")
    listings = L.title_grouping(tables.job_postings(spark, base_dir))
    listings = listings.withColumn("last_processed_time", F.date_format("last_processed_time", "yyyy-MM-dd"))
    csv_io.write_csv(listings, f"{path}/jobs", null=csv_io.NULL)
    skills = _skills_extract(spark, base_dir).withColumn("job_skills_list", F.to_json("job_skills_list"))
    csv_io.write_csv(skills, f"{path}/skills", null=csv_io.NULL)
    schema = ("posting_id BIGINT, job_link STRING, job_title STRING, company STRING, job_location STRING, "
              "first_seen STRING, search_country STRING, job_level STRING, job_type STRING, job_group STRING, "
              "last_processed_time STRING")
    return csv_io.read_csv(spark, f"{path}/jobs", schema, csv_io.NULL)


def warehouse_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create or replace catalog tables JOB_POSTINGS and JOB_SKILLS and report their row counts."""
    root = f"{checkpoint_root(spark)}/jobpulse/warehouse"
    catalog.publish_table(L.title_grouping(tables.job_postings(spark, base_dir)), "JOB_POSTINGS", root)
    catalog.publish_table(S.encode(tables.job_skills(spark, base_dir), 10), "JOB_SKILLS", root)
    counts = [(name, catalog.table_rows(spark, name)) for name in ("JOB_POSTINGS", "JOB_SKILLS")]
    return spark.createDataFrame(counts, "table_name STRING, n_rows BIGINT")


def _value_table(values: DataFrame, name: str, root: str) -> DataFrame:
    """Publish the distinct non-null values of the one column of ``values`` with an integer key each.

    Values published before keep their keys, also when nothing uses them any more; new ones are
    numbered after them. Returns the published table.
    """
    spark, value = values.sparkSession, values.columns[0]
    schema = f"{value}_key BIGINT, {value} STRING"
    held = store.read_or_empty(spark, f"{root}/{name}", schema)
    new = values.where(F.col(value).isNotNull()).distinct().join(held, value, "left_anti")
    last = held.agg(F.max(f"{value}_key")).first()[0] or 0
    numbered = L.row_sequence(new, [value], f"{value}_key", last + 1)
    catalog.publish_table(held.unionByName(numbered), name, root)
    return spark.table(name)


def _all_keys_known(used: DataFrame, values: DataFrame, key: str) -> None:
    """Stop if a key that ``used`` holds has no row in its value table."""
    lost = used.select(key).where(F.col(key).isNotNull()).distinct().join(values, key, "left_anti").count()
    if lost:
        raise ValueError(f"{lost} values of {key} have no row in their value table")


def listing_star_publish(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Publish listings and skills for dashboards as five catalog tables, and read them back joined.

    COMPANIES, LOCATIONS and SKILLS hold each value once, with a key that it keeps for good in
    ``warehouse_dir``; LISTINGS has a row per listing, and LISTING_SKILLS one per listing and skill. Value
    tables are published first and only ever grow, so readers always find the keys of listings in them.
    """
    root = warehouse_dir or f"{checkpoint_root(spark)}/jobpulse/warehouse"
    listings = L.group_titles(tables.job_postings(spark, base_dir).dropDuplicates(["posting_id"]))
    staged = work_dir(spark, "listing-star")
    lists = S.listing_skill_lists(tables.job_skills(spark, base_dir)).join(listings.select("posting_id"), "posting_id", "left_semi")
    lists.write.parquet(f"{staged}/lists")
    named = spark.read.schema(lists.schema).parquet(f"{staged}/lists").select("posting_id", F.explode("named").alias("skill"))
    companies = _value_table(listings.select("company"), "COMPANIES", root)
    locations = _value_table(listings.select(F.col("job_location").alias("location")), "LOCATIONS", root)
    skills = _value_table(named.select("skill"), "SKILLS", root)

    facts = (listings.join(companies, "company", "left").join(locations, F.col("job_location") == F.col("location"), "left")
             .select("posting_id", "job_title", "job_group", "first_seen", "company_key", "location_key"))
    links = named.join(skills, "skill", "left").select("posting_id", "skill_key")
    facts.write.parquet(f"{staged}/listings")
    links.write.parquet(f"{staged}/skills")
    facts, links = (spark.read.schema(df.schema).parquet(f"{staged}/{name}") for df, name in ((facts, "listings"), (links, "skills")))
    for used, values, key in ((facts, companies, "company_key"), (facts, locations, "location_key"), (links, skills, "skill_key")):
        _all_keys_known(used, values, key)
    catalog.publish_table(facts, "LISTINGS", root)
    catalog.publish_table(links, "LISTING_SKILLS", root)

    lists = (spark.table("LISTING_SKILLS").join(spark.table("SKILLS"), "skill_key")
             .groupBy("posting_id").agg(F.sort_array(F.collect_list("skill")).alias("skills")))
    return (spark.table("LISTINGS").join(spark.table("COMPANIES"), "company_key", "left")
            .join(spark.table("LOCATIONS"), "location_key", "left").join(lists, "posting_id", "left")
            .select("posting_id", "job_title", "job_group", "first_seen", "company_key", "company", "location_key",
                    F.col("location").alias("job_location"), F.coalesce("skills", F.array().cast("array<string>")).alias("skills")))


def history_publish(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Replace the stored postings table with a new version and read it back."""
    table_dir = table_dir or work_dir(spark, "stored-postings")
    store.publish(tables.posting_history(spark, base_dir), table_dir)
    return store.read_current(spark, table_dir, tables.POSTINGS_SCHEMA)


def stored_history_read(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Read the stored postings table, treating only a missing table as empty.

    The stored table lives in a versioned Parquet folder; when ``table_dir`` is not
    given, the input history is first published into a new one.
    """
    if table_dir is None:
        table_dir = work_dir(spark, "stored-postings")
        store.publish(tables.posting_history(spark, base_dir), table_dir)
    return store.read_or_empty(spark, table_dir, tables.POSTINGS_SCHEMA)
