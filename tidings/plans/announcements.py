"""Source-table quality: duplicate announcements, versions, hosts and event
fan-out, repeated event content, name variants and counterparties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import norm_company_name, url_host
from tidings.operators.ranking import first_by_struct
from tidings.plans.extract import ANNOUNCEMENT_COLUMNS, EVENT_COLUMNS
from tidings.plans.landing import archived_events
from tidings.sources.tables import read_table


def _present(c: str):
    """The column's value when it is neither NULL nor ''."""
    return F.when(F.col(c) != "", F.col(c))


def duplicates(announcements: DataFrame) -> DataFrame:
    """Announcement ids stored more than once and how the copies differ."""
    row = F.struct(*[F.col(c) for c in ANNOUNCEMENT_COLUMNS])
    return (announcements.groupBy("announcement_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(row).alias("versions"),
        F.countDistinct("url").alias("urls"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    ).where(F.col("copies") >= 2))


def duplicate_announcements(spark: SparkSession, root: str) -> DataFrame:
    """Announcement ids stored more than once."""
    return duplicates(read_table(spark, root, "announcements"))


def version_order() -> list:
    """Order of announcement versions: created_at, then url, then the
    remaining columns in table order; greatest first, NULL lowest."""
    rest = [c for c in ANNOUNCEMENT_COLUMNS if c not in ("created_at", "url")]
    return [F.col("created_at"), F.col("url"), *[F.col(c) for c in rest]]


def latest_versions(announcements: DataFrame) -> DataFrame:
    """One row per announcement id: its greatest version."""
    carry = [c for c in ANNOUNCEMENT_COLUMNS if c != "announcement_id"]
    return first_by_struct(announcements, ["announcement_id"], version_order(), carry).select(*ANNOUNCEMENT_COLUMNS)


def announcement_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Each announcement's version that entered the source last."""
    return latest_versions(read_table(spark, root, "announcements"))


def host_counts(announcements: DataFrame) -> DataFrame:
    a = announcements.where(F.col("url").isNotNull())
    return a.groupBy(url_host("url").alias("host")).agg(
        F.count(F.lit(1)).alias("announcements"), F.countDistinct("url").alias("urls"))


def url_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Announcements and distinct links per source host."""
    return host_counts(read_table(spark, root, "announcements"))


def fanout(events: DataFrame, announcements: DataFrame) -> DataFrame:
    """Events per announcement id and whether the announcement exists."""
    per = events.where(F.col("announcement_id").isNotNull()).groupBy("announcement_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("event_type").alias("event_types"),
        F.countDistinct(_present("subject_id")).alias("subjects"),
    )
    known = announcements.select("announcement_id").distinct().withColumn("_known", F.lit(True))
    return (per.join(known, "announcement_id", "left")
            .select("announcement_id", "events", "event_types", "subjects",
                    F.coalesce("_known", F.lit(False)).alias("known")))


def announcement_event_fanout(spark: SparkSession, root: str) -> DataFrame:
    """How many events each announcement produced and whether it exists."""
    return fanout(read_table(spark, root, "announcement_events"), read_table(spark, root, "announcements"))


def repeated_content(events: DataFrame) -> DataFrame:
    """Sets of events equal in every column but ``id`` (NULL equal to NULL)."""
    content = [c for c in EVENT_COLUMNS if c != "id"]
    return (events.groupBy(*content).agg(
        F.min("id").alias("first_id"),
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.count(F.lit(1)).alias("copies"),
    ).where(F.col("copies") >= 2)
        .select("first_id", "ids", "copies", "announcement_id", "subject_id", "event_type"))


def repeated_event_content(spark: SparkSession, root: str) -> DataFrame:
    """Events stored more than once under different ids."""
    return repeated_content(read_table(spark, root, "announcement_events"))


def name_variants(events: DataFrame) -> DataFrame:
    e = events.where(F.col("subject_id").isNotNull() & (F.col("subject_id") != ""))
    return (e.groupBy("subject_id").agg(
        F.sort_array(F.collect_set("event_subject")).alias("names"),
        F.count(F.lit(1)).alias("events"),
    ).where(F.size("names") >= 2))


def subject_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Company ids that appear under more than one spelling of their name."""
    return name_variants(read_table(spark, root, "announcement_events"))


def pairs(events: DataFrame) -> DataFrame:
    ok = (F.col("subject_id").isNotNull() & (F.col("subject_id") != "") & F.col("object_id").isNotNull()
          & (F.col("object_id") != "") & (F.col("subject_id") != F.col("object_id")))
    return events.where(ok).groupBy("subject_id", "object_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("event_type").alias("event_types"),
        F.min("id").alias("first_id"),
    )


def counterparty_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Events linking each subject company to each counterparty."""
    return pairs(read_table(spark, root, "announcement_events"))


def repair_subject_ids(events: DataFrame) -> DataFrame:
    """Events with missing company ids filled in from the company's name, and ``id_source``.

    A name's known ids come from all subjects and objects that carry it; two
    are enough to tell that it is ambiguous, so no name gathers a long list.
    """
    sides = [events.select(norm_company_name(f"event_{side}").alias("_name"), F.col(f"{side}_id").alias("_id")) for side in ("subject", "object")]
    known = (sides[0].union(sides[1]).where("_name != '' and _id != ''").groupBy("_name")
             .agg(F.min("_id").alias("_least"), F.max("_id").alias("_most")))
    given = F.coalesce(F.col("subject_id") != "", F.lit(False))
    # Only rows without an id look their name up, so a common name does not fill a task.
    missing = events.where(~given).withColumn("_own", norm_company_name("event_subject"))
    found = missing.join(known, F.col("_own") == F.col("_name"), "left")
    source = (F.when(F.col("_least").isNull(), "unknown").when(F.col("_least") == F.col("_most"), "by_name").otherwise("ambiguous"))
    filled = found.withColumn("id_source", source).withColumn(
        "subject_id", F.when(F.col("id_source") == "by_name", F.col("_least")).otherwise(F.col("subject_id")))
    return events.where(given).withColumn("id_source", F.lit("given")).unionByName(filled.select(*events.columns, "id_source"))


def subject_id_repair(spark: SparkSession, root: str) -> DataFrame:
    """Source events with missing company ids restored where the name allows only one."""
    return repair_subject_ids(read_table(spark, root, "announcement_events"))


def merge_candidates(events: DataFrame) -> DataFrame:
    """Pairs of company ids that share a name, once spaces and parentheses are made alike, but never a day.

    Lines are reduced to one row per id and name, and per id, before ids meet.
    """
    seen = events.where("subject_id != ''").select(F.col("subject_id").alias("id"), norm_company_name("event_subject").alias("name"), "dt")
    names = seen.where("name != ''").select("id", "name").distinct()
    spans = seen.groupBy("id").agg(F.collect_set("dt").alias("days"))
    pairs = (names.withColumnRenamed("id", "company_id").join(names.withColumnRenamed("id", "other_id"), "name").where("company_id < other_id")
             .groupBy("company_id", "other_id").agg(F.array_sort(F.collect_list("name")).alias("names")))
    for end in ("company", "other"):
        pairs = pairs.join(spans.select(F.col("id").alias(f"{end}_id"), F.col("days").alias(f"_{end}")), f"{end}_id")
    return pairs.where(~F.arrays_overlap("_company", "_other")).select(
        "company_id", "other_id", "names", F.array_min("_company").alias("first_dt"), F.array_max("_company").alias("last_dt"),
        F.array_min("_other").alias("other_first_dt"), F.array_max("_other").alias("other_last_dt"))


def subject_id_merge_review(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of company ids in the archive that may be one company, for review."""
    return merge_candidates(archived_events(spark, root))
