"""Per-country summaries of the message log, computed in one batch pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.operators import records, summary
from tidewater.plans.tables import messages
from tidewater.schemas import SUMMARY_CONTRACT

# DuckDB statement of the per-country summary, computed straight from the
# JSON text with DuckDB's own JSON functions; it checks the Spark job.
COUNTRY_SUMMARY_SQL = """
WITH v AS (
  SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM user_messages
), f AS (
  SELECT
    CASE WHEN json_type(j, '$.location') = 'OBJECT' THEN
      CASE json_type(j, '$.location.country')
        WHEN 'VARCHAR' THEN json_extract_string(j, '$.location.country')
        WHEN 'NULL' THEN NULL
        ELSE json_extract(j, '$.location.country')::VARCHAR END
    END AS country,
    CASE WHEN json_type(j, '$.dob') = 'OBJECT'
          AND json_type(j, '$.dob.age') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract(j, '$.dob.age') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract(j, '$.dob.age') AS BIGINT) END AS age
  FROM v
)
SELECT country, count(*)::BIGINT AS user_count, avg(age)::DOUBLE AS avg_age
FROM f GROUP BY country
"""


def parsed_country_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages parsed for just the two fields the summaries use."""
    return records.parse(messages(spark, tables_dir), paths=["location.country", "dob.age"])


def country_summary_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: message count and mean age per exact country, in one pass."""
    return summary.by_size(summary.group_summary(parsed_country_age(spark, tables_dir)))


def country_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary with a gap-free position: largest first, then by country."""
    s = summary.group_summary(parsed_country_age(spark, tables_dir))
    return summary.with_position(s).orderBy("position")


def summary_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary cast to its declared table contract (count as INT, checked)."""
    s = summary.group_summary(parsed_country_age(spark, tables_dir))
    return records.conform(s, SUMMARY_CONTRACT)


def country_share_of_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of all messages.

    The total comes from the summary itself (one row per country), so the
    message log is scanned once.
    """
    s = summary.group_summary(parsed_country_age(spark, tables_dir)).select("country", "user_count")
    total = F.sum("user_count").over(Window.partitionBy())
    return s.select("country", "user_count", (F.col("user_count") / total).cast("double").alias("share"))


def _parsed(spark: SparkSession, tables_dir: str, *paths: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return records.parse(messages(spark, tables_dir), keep=list(keep), paths=list(paths))


def country_gender_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean age per (country, gender), per country and overall.

    One ROLLUP aggregate; grouping_id tells a subtotal from a real NULL group.
    """
    p = _parsed(spark, tables_dir, "location.country", "gender", "dob.age")
    g = p.rollup(F.col("location.country").alias("country"), F.col("gender")).agg(
        F.count(F.lit(1)).alias("user_count"),
        F.avg("dob.age").cast("double").alias("avg_age"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "country_gender").when(F.col("gid") == 1, "country").otherwise("all")
    return g.select(level.alias("level"), "country", "gender", "user_count", "avg_age")


def age_histogram_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per country in ten-year age buckets (floor of age / 10, times 10)."""
    p = _parsed(spark, tables_dir, "location.country", "dob.age").where(F.col("dob.age").isNotNull())
    bucket = (F.floor(F.col("dob.age") / 10) * 10).cast("int")
    return p.groupBy(F.col("location.country").alias("country"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("users"))


def median_age_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median age per country.

    Spark's exact percentile keeps a value -> count map per group, so its
    memory grows with the distinct ages of a group, not its rows, and it
    merges partial maps before the shuffle.
    """
    p = _parsed(spark, tables_dir, "location.country", "dob.age")
    return p.groupBy(F.col("location.country").alias("country")).agg(
        F.count("dob.age").alias("ages"),
        F.percentile(F.col("dob.age"), 0.5).cast("double").alias("median_age"),
    )


def top_cities_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three busiest cities of each country, ties at the boundary kept.

    Rows are counted per (country, city) first; the ranking window then sees
    one row per city, never one row per message.
    """
    p = _parsed(spark, tables_dir, "location.country", "location.city")
    counts = (
        p.where(F.col("location.country").isNotNull() & F.col("location.city").isNotNull())
        .groupBy(F.col("location.country").alias("country"), F.col("location.city").alias("city"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    w = Window.partitionBy("country").orderBy(F.col("messages").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= 3)


def email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct addresses per e-mail domain."""
    from tidewater.functions.text import strip_unicode_space

    p = _parsed(spark, tables_dir, "email").where(F.col("email").isNotNull())
    e = F.lower(strip_unicode_space(F.col("email")))
    after = F.substring_index(e, "@", -1)
    domain = F.when((F.instr(e, "@") > 0) & (after != ""), after)
    return p.select(e.alias("e"), domain.alias("domain")).groupBy("domain").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("e").alias("addresses"))


def registration_year_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per country and UTC year of a strictly ISO-8601 registration date."""
    from tidewater.functions.time import ISO_UTC, parse_iso_utc

    p = _parsed(spark, tables_dir, "location.country", "registered.date")
    d = F.col("registered.date")
    year = F.regexp_extract(d, ISO_UTC, 1).try_cast("int")
    return (
        p.where(parse_iso_utc(d).isNotNull())
        .groupBy(F.col("location.country").alias("country"), year.alias("year"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def geo_grid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per 10x10-degree cell of valid top-level coordinates."""
    p = _parsed(spark, tables_dir, "coordinates")
    lat, lon = F.col("coordinates.latitude"), F.col("coordinates.longitude")
    ok = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    def cell(c):
        return (F.floor(c / 10) * 10).cast("int")

    return p.where(ok).groupBy(cell(lat).alias("cell_lat"), cell(lon).alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("messages"))


def distinct_people_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct message keys (people) per country."""
    p = _parsed(spark, tables_dir, "location.country", keep=("key",))
    return p.groupBy(F.col("location.country").alias("country")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("key").alias("people"))


def _country_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact country: rows, age sum and age count. Exact and small: the
    text folding below then runs once per distinct spelling, not per row."""
    p = _parsed(spark, tables_dir, "location.country", "dob.age")
    return p.groupBy(F.col("location.country").alias("country")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("dob.age").cast("bigint")).alias("age_sum"),
        F.count("dob.age").alias("age_n"))


def normalized_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean age per country after folding case, white space and
    Unicode composition."""
    from tidewater.functions.text import fold_country

    parts = _country_partials(spark, tables_dir).withColumn("country_norm", fold_country(F.col("country")))
    return parts.groupBy("country_norm").agg(
        F.sum("n").cast("bigint").alias("user_count"),
        (F.sum("age_sum") / F.sum("age_n")).cast("double").alias("avg_age"))


def country_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country spellings that fold to the same name, with their counts."""
    from tidewater.functions.text import fold_country

    parts = _country_partials(spark, tables_dir).where(F.col("country").isNotNull())
    parts = parts.select(fold_country(F.col("country")).alias("norm"), F.col("country").alias("variant"),
                         F.col("n").alias("messages")).where(F.col("norm").isNotNull())
    w = Window.partitionBy("norm")
    return parts.withColumn("k", F.count(F.lit(1)).over(w)).where(F.col("k") >= 2).drop("k")
