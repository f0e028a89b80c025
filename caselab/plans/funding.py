"""Investment screening: company keys, round-to-company join, funding types, countries and sectors.

Rounds and companies join on a normalised permalink (non-ASCII deleted,
lower-cased).  Both sides grow with the data, so that join is a shuffle
join on the key (adaptive execution may still broadcast a side that turns
out small at run time, the sector mapping included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselab.functions.bands import argmax_column
from caselab.functions.text import first_token, normalise_key, strip_non_ascii
from caselab.operators.profile import candidate_keys
from caselab.operators.rows import top_k
from caselab.session import output_path
from caselab.sources.files import read_delimited
from caselab.sources.tables import read_table

# The nine main sectors: flag columns of the sector mapping, in file order.
SECTORS = [
    "automotive_sports",
    "blanks",
    "cleantech_semiconductors",
    "entertainment",
    "health",
    "manufacturing",
    "news_search_messaging",
    "others",
    "social_finance_analytics_advertising",
]

CANDIDATE_TYPES = ["venture", "seed", "angel", "private_equity"]
TARGET_LOW, TARGET_HIGH = 5_000_000, 15_000_000
CHOSEN_COUNTRIES = ["USA", "GBR", "IND"]
CHOSEN_TYPE = "venture"

# A '0' touching a letter was exported in place of 'na' ('Fi0nce'); a '0'
# between digits or symbols ('Web 2.0') is genuine.
ZERO_FOR_NA = r"(?<=[A-Za-z])0|0(?=[A-Za-z])"


def companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "companies")


def rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rounds")


def sector_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sector_map")


def read_company_files(spark: SparkSession, companies_path: str, rounds_path: str) -> tuple[DataFrame, DataFrame]:
    """Raw company (tab-separated) and round (comma-separated) files, both Latin-1."""
    return (
        read_delimited(spark, companies_path, sep="\t", encoding="ISO-8859-1"),
        read_delimited(spark, rounds_path, sep=",", encoding="ISO-8859-1"),
    )


def company_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each company column can serve as a key (distinct lower-cased values = rows)."""
    return candidate_keys(companies(spark, base_dir))


def _company_keys(c: DataFrame) -> DataFrame:
    return c.select(normalise_key("permalink").alias("key"))


def orphan_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounds whose normalised company permalink matches no company."""
    r = rounds(spark, base_dir).withColumn("key", normalise_key("company_permalink"))
    keys = _company_keys(companies(spark, base_dir))
    return r.join(keys, "key", "left_anti").select("funding_round_permalink", "company_permalink")


def _companies_by_key(c: DataFrame) -> DataFrame:
    """One company per normalised key (the smallest stored permalink if several fold together)."""
    cleaned = c.select(
        normalise_key("permalink").alias("permalink_key"),
        F.struct(
            F.col("permalink").alias("stored"),
            strip_non_ascii("name").alias("name"),
            strip_non_ascii("category_list").alias("category_list"),
            strip_non_ascii("country_code").alias("country_code"),
            strip_non_ascii("status").alias("status"),
        ).alias("c"),
    )
    return cleaned.groupBy("permalink_key").agg(F.min_by("c", "c.stored").alias("c"))


def master_frame(rounds_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Rounds with an amount joined to their company on the normalised key."""
    r = rounds_df.where(F.col("raised_amount_usd").isNotNull()).withColumn(
        "permalink_key", normalise_key("company_permalink")
    )
    joined = r.join(_companies_by_key(companies_df), "permalink_key", "inner")
    return joined.select(
        "funding_round_permalink",
        F.col("permalink_key").alias("permalink"),
        "c.name",
        "c.category_list",
        "c.country_code",
        "c.status",
        "funding_round_type",
        "funding_round_code",
        "raised_amount_usd",
    )


def funding_master_frame(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The joined analysis table, written as Parquet and read back."""
    path = output_path(spark, "funding_master_frame", out_dir)
    master_frame(rounds(spark, base_dir), companies(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _master(spark: SparkSession, base_dir: str) -> DataFrame:
    return master_frame(rounds(spark, base_dir), companies(spark, base_dir))


def funding_type_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounds and mean round size of the candidate types, flagged when within the target range."""
    m = _master(spark, base_dir).where(F.col("funding_round_type").isin(*CANDIDATE_TYPES))
    return (
        m.groupBy("funding_round_type")
        .agg(F.count(F.lit(1)).alias("n_rounds"), F.avg("raised_amount_usd").alias("avg_raised_usd"))
        .withColumn("in_target_range", F.col("avg_raised_usd").between(TARGET_LOW, TARGET_HIGH))
    )


def top_countries_by_funding(spark: SparkSession, base_dir: str, funding_type: str | None = CHOSEN_TYPE) -> DataFrame:
    """The nine countries with the most funding of the chosen type (``None``: all types)."""
    m = _master(spark, base_dir).where(F.col("country_code").isNotNull())
    if funding_type is not None:
        m = m.where(F.col("funding_round_type") == funding_type)
    return top_k(
        m,
        "country_code",
        9,
        agg=F.sum("raised_amount_usd"),
        name="total_raised_usd",
        extra_aggs={"n_rounds": F.count(F.lit(1))},
    ).select("country_code", "total_raised_usd", "n_rounds", "rank")


def repaired_mapping(mapping: DataFrame) -> DataFrame:
    """Mapping keyed by lower-cased repaired category, with the name of its main sector."""
    repaired = mapping.select(
        F.lower(F.regexp_replace("category_list", ZERO_FOR_NA, "na")).alias("category_key"),
        argmax_column(SECTORS).alias("main_sector"),
    ).where(F.col("category_key").isNotNull())
    # Rows equal in category are copies; keep one per key deterministically.
    return repaired.groupBy("category_key").agg(F.min("main_sector").alias("main_sector"))


def sector_lookup(companies_df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Each company's primary category and main sector (NULL when unmapped)."""
    c = companies_df.select("permalink", first_token("category_list", "|").alias("primary_category"))
    m = repaired_mapping(mapping)
    return c.join(m, F.lower(c["primary_category"]) == m["category_key"], "left").select(
        "permalink", "primary_category", "main_sector"
    )


def company_sector_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary category and main sector of every company."""
    return sector_lookup(companies(spark, base_dir), sector_map(spark, base_dir))


def unmapped_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased primary categories that the repaired mapping does not cover, with company counts."""
    lk = company_sector_lookup(spark, base_dir)
    return (
        lk.where(F.col("primary_category").isNotNull() & F.col("main_sector").isNull())
        .groupBy(F.lower("primary_category").alias("primary_category"))
        .agg(F.count(F.lit(1)).alias("n_companies"))
    )


def _chosen_investments(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _master(spark, base_dir).where(
        (F.col("funding_round_type") == CHOSEN_TYPE)
        & F.col("raised_amount_usd").between(TARGET_LOW, TARGET_HIGH)
        & F.col("country_code").isin(*CHOSEN_COUNTRIES)
    )
    lk = company_sector_lookup(spark, base_dir).select(
        normalise_key("permalink").alias("permalink"), "main_sector"
    ).where(F.col("main_sector").isNotNull())
    # One sector per normalised key (keys that fold together share the company row).
    lk = lk.groupBy("permalink").agg(F.min("main_sector").alias("main_sector"))
    return m.join(lk, "permalink")


def _sector_ranks(inv: DataFrame) -> DataFrame:
    s = inv.groupBy("country_code", "main_sector").agg(
        F.count(F.lit(1)).alias("n_investments"), F.sum("raised_amount_usd").alias("total_raised_usd")
    )
    w = Window.partitionBy("country_code").orderBy(
        F.col("n_investments").desc(), F.col("total_raised_usd").desc(), F.col("main_sector")
    )
    return s.withColumn("sector_rank", F.row_number().over(w).cast("int"))


def sector_investment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and total of target-size venture rounds per main sector in the chosen countries."""
    return _sector_ranks(_chosen_investments(spark, base_dir))


def top_company_per_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """In each chosen country's two leading sectors, the company that raised the most."""
    inv = _chosen_investments(spark, base_dir)
    lead = _sector_ranks(inv).where(F.col("sector_rank") <= 2).select("country_code", "main_sector", "sector_rank")
    per_company = (
        inv.join(F.broadcast(lead), ["country_code", "main_sector"])
        .groupBy("country_code", "main_sector", "sector_rank", "permalink")
        .agg(F.sum("raised_amount_usd").alias("total_raised_usd"), F.min("name").alias("name"))
    )
    w = Window.partitionBy("country_code", "main_sector").orderBy(F.col("total_raised_usd").desc(), F.col("permalink"))
    return (
        per_company.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("country_code", "main_sector", "sector_rank", "permalink", "name", "total_raised_usd")
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views ``companies``, ``rounds`` and ``sector_map``.

_KEY_SQL = "lower(regexp_replace({c}, '[^\\x00-\\x7F]', '', 'g'))"
_STRIP_SQL = "regexp_replace({c}, '[^\\x00-\\x7F]', '', 'g')"

ORPHAN_ROUNDS_SQL = f"""
SELECT funding_round_permalink, company_permalink FROM rounds r
WHERE NOT EXISTS (SELECT 1 FROM companies c WHERE {_KEY_SQL.format(c='c.permalink')} = {_KEY_SQL.format(c='r.company_permalink')})"""

FUNDING_MASTER_FRAME_SQL = f"""
WITH c AS (
  SELECT {_KEY_SQL.format(c='permalink')} AS k,
         arg_min({_STRIP_SQL.format(c='name')}, permalink) AS name,
         arg_min({_STRIP_SQL.format(c='category_list')}, permalink) AS category_list,
         arg_min({_STRIP_SQL.format(c='country_code')}, permalink) AS country_code,
         arg_min({_STRIP_SQL.format(c='status')}, permalink) AS status
  FROM companies GROUP BY 1)
SELECT r.funding_round_permalink, c.k AS permalink, c.name, c.category_list, c.country_code, c.status,
       r.funding_round_type, r.funding_round_code, r.raised_amount_usd
FROM rounds r JOIN c ON c.k = {_KEY_SQL.format(c='r.company_permalink')}
WHERE r.raised_amount_usd IS NOT NULL"""

FUNDING_TYPE_AVERAGES_SQL = f"""
SELECT funding_round_type, count(*) AS n_rounds, avg(raised_amount_usd) AS avg_raised_usd,
       avg(raised_amount_usd) BETWEEN 5000000 AND 15000000 AS in_target_range
FROM ({FUNDING_MASTER_FRAME_SQL}) WHERE funding_round_type IN ('venture', 'seed', 'angel', 'private_equity')
GROUP BY 1"""

TOP_COUNTRIES_BY_FUNDING_SQL = f"""
SELECT country_code, sum(raised_amount_usd) AS total_raised_usd, count(*) AS n_rounds,
       CAST(row_number() OVER (ORDER BY sum(raised_amount_usd) DESC, country_code) AS INT) AS rank
FROM ({FUNDING_MASTER_FRAME_SQL}) WHERE funding_round_type = 'venture' AND country_code IS NOT NULL
GROUP BY 1 ORDER BY total_raised_usd DESC, country_code LIMIT 9"""

_MAPPING_SQL = """
SELECT lower(regexp_replace(regexp_replace(category_list, '([A-Za-z])0', '\\1na', 'g'), '0([A-Za-z])', 'na\\1', 'g')) AS category_key,
       min(CASE
                WHEN automotive_sports = 1 THEN 'automotive_sports'
                WHEN blanks = 1 THEN 'blanks'
                WHEN cleantech_semiconductors = 1 THEN 'cleantech_semiconductors'
                WHEN entertainment = 1 THEN 'entertainment'
                WHEN health = 1 THEN 'health'
                WHEN manufacturing = 1 THEN 'manufacturing'
                WHEN news_search_messaging = 1 THEN 'news_search_messaging'
                WHEN others = 1 THEN 'others'
                WHEN social_finance_analytics_advertising = 1 THEN 'social_finance_analytics_advertising' END) AS main_sector
FROM sector_map WHERE category_list IS NOT NULL GROUP BY 1"""

COMPANY_SECTOR_LOOKUP_SQL = f"""
WITH m AS ({_MAPPING_SQL}),
c AS (SELECT permalink, CASE WHEN category_list IS NULL THEN NULL
                             WHEN strpos(category_list, '|') > 0 THEN substr(category_list, 1, strpos(category_list, '|') - 1)
                             ELSE category_list END AS primary_category FROM companies)
SELECT c.permalink, c.primary_category, m.main_sector FROM c LEFT JOIN m ON lower(c.primary_category) = m.category_key"""

UNMAPPED_CATEGORIES_SQL = f"""
SELECT lower(primary_category) AS primary_category, count(*) AS n_companies
FROM ({COMPANY_SECTOR_LOOKUP_SQL}) WHERE primary_category IS NOT NULL AND main_sector IS NULL GROUP BY 1"""

_CHOSEN_SQL = f"""
SELECT m.*, s.main_sector FROM ({FUNDING_MASTER_FRAME_SQL}) m
JOIN (SELECT {_KEY_SQL.format(c='permalink')} AS permalink, min(main_sector) AS main_sector
      FROM ({COMPANY_SECTOR_LOOKUP_SQL}) WHERE main_sector IS NOT NULL GROUP BY 1) s USING (permalink)
WHERE m.funding_round_type = 'venture' AND m.raised_amount_usd BETWEEN 5000000 AND 15000000
  AND m.country_code IN ('USA', 'GBR', 'IND')"""

SECTOR_INVESTMENT_SUMMARY_SQL = f"""
SELECT country_code, main_sector, count(*) AS n_investments, sum(raised_amount_usd) AS total_raised_usd,
       CAST(row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, sum(raised_amount_usd) DESC, main_sector) AS INT) AS sector_rank
FROM ({_CHOSEN_SQL}) GROUP BY 1, 2"""

TOP_COMPANY_PER_SECTOR_SQL = f"""
WITH inv AS ({_CHOSEN_SQL}),
lead AS (SELECT country_code, main_sector, sector_rank FROM ({SECTOR_INVESTMENT_SUMMARY_SQL}) WHERE sector_rank <= 2),
pc AS (SELECT i.country_code, i.main_sector, l.sector_rank, i.permalink, min(i.name) AS name,
              sum(i.raised_amount_usd) AS total_raised_usd
       FROM inv i JOIN lead l USING (country_code, main_sector) GROUP BY 1, 2, 3, 4)
SELECT country_code, main_sector, sector_rank, permalink, name, total_raised_usd FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, main_sector ORDER BY total_raised_usd DESC, permalink) AS r FROM pc)
WHERE r = 1"""

COMPANY_KEY_AUDIT_SQL = """
SELECT column_name, n_rows, n_distinct_lower, n_distinct_lower = n_rows AS is_candidate_key FROM (
  SELECT 'permalink' AS column_name, count(*) AS n_rows, count(DISTINCT lower(permalink)) AS n_distinct_lower FROM companies
  UNION ALL SELECT 'name', count(*), count(DISTINCT lower(name)) FROM companies
  UNION ALL SELECT 'category_list', count(*), count(DISTINCT lower(category_list)) FROM companies
  UNION ALL SELECT 'status', count(*), count(DISTINCT lower(status)) FROM companies
  UNION ALL SELECT 'country_code', count(*), count(DISTINCT lower(country_code)) FROM companies
  UNION ALL SELECT 'founded_at', count(*), count(DISTINCT lower(founded_at)) FROM companies)"""
