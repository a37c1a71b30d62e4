"""What the messages say about people: where they move, their best profile, and
counts of them that can be published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater import paths
from tidewater.functions.text import fold_country
from tidewater.functions.time import utc_date
from tidewater.operators import history, records, responses as R
from tidewater.operators.identity import norm_email
from tidewater.plans.tables import messages, responses


def with_folded_country(df: DataFrame) -> DataFrame:
    """Adds ``country_norm``. Each spelling is folded once, not each row."""
    names = df.select("country").distinct().select("country", fold_country(F.col("country")).alias("country_norm"))
    return df.join(names.where("country_norm is not null"), "country", "left")


def homes_by_day(log: DataFrame) -> DataFrame:
    """(person, day, home): each person's last country on every day they were heard of.
    Grouped maxima, merged before the shuffle, so a busy key costs a row per task and day."""
    order = ["timestamp", "offset", "partition", "topic"]
    p = records.parse(log.where(F.col("key").isNotNull()), keep=["key", *order], paths=["location.country"])
    rows = with_folded_country(p.select(F.col("key").alias("person"), *order, F.col("location.country").alias("country"))).where("country_norm is not null")
    return rows.groupBy("person", utc_date(F.col("timestamp")).alias("day")).agg(F.max_by("country_norm", F.struct(*order)).alias("home"))


def moves_by_day(homes: DataFrame) -> DataFrame:
    """Per day and country with a change: people who joined, moved in or out, and how many
    live there afterwards. The windows see a row per day of a person or country."""
    before = F.lag("home").over(Window.partitionBy("person").orderBy("day"))
    changed = homes.withColumn("before", before).where("before is null or before <> home")
    kinds = F.when(F.col("before").isNull(), F.array(F.struct(F.col("home").alias("country"), F.lit("joined").alias("kind")))).otherwise(
        F.array(F.struct(F.col("home").alias("country"), F.lit("moved_in").alias("kind")), F.struct(F.col("before").alias("country"), F.lit("moved_out").alias("kind"))))
    events = changed.select("day", F.inline(kinds))
    counts = events.groupBy("day", "country").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in ("joined", "moved_in", "moved_out")])
    people = F.sum(F.col("joined") + F.col("moved_in") - F.col("moved_out")).over(Window.partitionBy("country").orderBy("day"))
    return counts.withColumn("people", people)


def country_moves_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who joined, moved into and moved out of each country, day by day."""
    return moves_by_day(homes_by_day(messages(spark, tables_dir)))


#: Groups of a release, the finest first.
LEVELS = (("country", "city", "gender", "age_band"), ("country", "gender", "age_band"), ("country",))


def release(people: DataFrame, k: int = 5) -> DataFrame:
    """Counts of people in groups of ``k`` or more. Who is in a smaller group goes on to
    the next, coarser level; who is still in one at the end is left out."""
    left = people.groupBy(*LEVELS[0]).agg(F.count(F.lit(1)).alias("people"))
    out = []
    for level, columns in enumerate(LEVELS, 1):
        groups = left.groupBy(*columns).agg(F.sum("people").alias("people"))
        unused = [F.lit(None).cast(people.schema[c].dataType).alias(c) for c in LEVELS[0] if c not in columns]
        out.append(groups.where(F.col("people") >= k).select(F.lit(level).alias("level"), *columns, *unused, "people").select("level", *LEVELS[0], "people"))
        left = groups.where(F.col("people") < k)
    return reduce(DataFrame.unionByName, out)


def anonymous_people_release(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Writes people counts by place, gender and age of which none has fewer than ``k``."""
    p = records.parse(messages(spark, tables_dir).where(F.col("key").isNotNull()), keep=["partition", "offset", "timestamp", "key"],
                      paths=["location.country", "location.city", "dob.age", "gender"], only_objects=True)
    rows = p.select(records.utf8("key").alias("key"), "timestamp", "offset", "partition", F.col("location.country").alias("country"),
                    F.col("location.city").alias("city"), "gender", (F.floor(F.col("dob.age") / 10) * 10).alias("age_band"))
    latest = with_folded_country(history.latest_per_key(rows, ["country", "city", "gender", "age_band"]))
    run = paths.new_run_dir(spark, "release")
    people = paths.materialise(latest.select(F.col("country_norm").alias("country"), "city", "gender", "age_band"), run, "people")
    return paths.materialise(release(people, k), run, "groups")


def merge_profiles(rows: DataFrame) -> DataFrame:
    """One profile per e-mail address from unified profiles with the time ``seen``.

    Each field comes from the latest record that has it, country and city together. Of
    records of the same time, the greatest value wins, so their order doesn't matter.
    """
    email = norm_email(F.col("email"))
    rows = rows.withColumn("email", F.when(email != "", email)).where("email is not null")

    def latest(*fields: str):
        whole = reduce(lambda a, b: a & b, (F.col(f).isNotNull() for f in fields))
        return F.max(F.when(whole, F.struct("seen", *fields)))

    single = ["gender", "name_first", "name_last", "dob_age", "phone"]
    merged = rows.groupBy("email").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("login_uuid").alias("uuids"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"),
        *[latest(f).alias(f) for f in single], latest("location_country", "location_city").alias("place"))
    return merged.select("email", "records", "uuids", "first_seen", "last_seen", *[F.col(f"{f}.{f}").alias(f) for f in single],
                         F.col("place.location_country").alias("country"), F.col("place.location_city").alias("city"))


def golden_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the best profile of each e-mail address in the message log and the responses."""
    logged = records.unify(messages(spark, tables_dir).withColumn("seen", F.col("timestamp")), keep=["seen"])
    found = R.elements(R.usable(R.once(responses(spark, tables_dir))))
    # A response's records are told apart by its id and their position in it.
    fetched = records.unify(found.select(F.lit("responses").alias("topic"), F.col("position").alias("partition"), F.col("response_id").alias("offset"),
                                         F.encode("profile", "UTF-8").alias("value"), F.col("fetched_at").alias("seen")), keep=["seen"])
    return paths.materialise(merge_profiles(logged.unionByName(fetched)), paths.new_run_dir(spark, "golden"), "profiles")
