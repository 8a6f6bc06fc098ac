"""Listed-company snapshots and the listing directory.

``listed_a`` (A-share) and ``listed_h`` (Hong Kong) hold weekly snapshots
partitioned by ``dt``.  Only each table's newest snapshot counts; it is
resolved per table.  The directory has one row per exact company name with
its market tags ('a', 'h'), repeats kept and sorted.  Its size is bounded by
the number of listed companies, not by the event volume, so joins against it
broadcast it after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.labels import UNFAVOURABLE, event_polarity, listing_type_resolve
from tidings.functions.text import fold_company_name, norm_company_name
from tidings.operators.joins import broadcast_if_small
from tidings.operators.spelling import near_texts
from tidings.plans.landing import archived_events, landed_all_days, scan_day
from tidings.sources.tables import latest_value, read_table

MARKET_TABLES = {"a": "listed_a", "h": "listed_h"}


def newest_snapshot(listing: DataFrame) -> DataFrame:
    """Rows of the greatest ``dt`` only (a literal filter, so it prunes)."""
    day = latest_value(listing, "dt")
    return listing.where(F.col("dt") == F.lit(day))


def tagged_union(frames_by_tag: dict[str, DataFrame], tag_column: str = "market") -> DataFrame:
    """Append frames, each tagged with its key; duplicates kept."""
    out = None
    for tag, df in frames_by_tag.items():
        t = df.withColumn(tag_column, F.lit(tag))
        out = t if out is None else out.unionByName(t)
    return out


def newest_listings(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot of each market, tagged by market."""
    return tagged_union({tag: newest_snapshot(read_table(spark, root, name))
                         for tag, name in MARKET_TABLES.items()})


def latest_snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest snapshot of each listing table, tagged by market."""
    return newest_listings(spark, root).select("company_name", "stock_code", "dt", "market")


def directory_from(listings: DataFrame) -> DataFrame:
    """One row per company name (NULL names together) with sorted market tags."""
    return listings.groupBy("company_name").agg(F.sort_array(F.collect_list("market")).alias("tags"))


def directory(spark: SparkSession, root: str) -> DataFrame:
    return directory_from(newest_listings(spark, root))


def listing_directory(spark: SparkSession, root: str) -> DataFrame:
    """The listing directory built from the newest snapshots."""
    return directory(spark, root)


def attach_tags(df: DataFrame, dir_df: DataFrame, name_col: str = "event_subject") -> DataFrame:
    """Left-join directory tags by exact company name; every row is kept and
    the directory is unique by name, so the row count holds.  NULL names
    never match."""
    d = broadcast_if_small(dir_df.where(F.col("company_name").isNotNull())
                           .select(F.col("company_name").alias("_dir_name"), "tags"))
    return df.join(d, df[name_col] == d["_dir_name"], "left").drop("_dir_name")


def subject_listing_enrich(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Every landed event of a day with the market tags of its company name."""
    day = scan_day(read_table(spark, root, "landed_lines"), run_date)
    return attach_tags(day, directory(spark, root)).select(
        "id", "event_subject", "subject_id", "news_type", "event_type", "tags")


def snapshot_changes(listing: DataFrame, market: str) -> DataFrame:
    """Names added and removed between a table's two newest snapshots."""
    days = [r[0] for r in listing.select("dt").distinct().orderBy(F.col("dt").desc()).limit(2).collect()]
    spark = listing.sparkSession
    schema = "market string, company_name string, change string, from_dt string, to_dt string"
    if len(days) < 2:
        return spark.createDataFrame([], schema)
    to_dt, from_dt = days[0], days[1]
    names = listing.where(F.col("company_name").isNotNull())
    new = names.where(F.col("dt") == to_dt).select("company_name").distinct()
    old = names.where(F.col("dt") == from_dt).select("company_name").distinct()
    added = new.join(old, "company_name", "left_anti").withColumn("change", F.lit("added"))
    removed = old.join(new, "company_name", "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select(
        F.lit(market).alias("market"), "company_name", "change",
        F.lit(from_dt).alias("from_dt"), F.lit(to_dt).alias("to_dt"))


def listing_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Companies entering or leaving each market between its two newest snapshots."""
    out = None
    for tag, name in MARKET_TABLES.items():
        ch = snapshot_changes(read_table(spark, root, name), tag)
        out = ch if out is None else out.unionByName(ch)
    return out


def coverage(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Per market: listed names, names seen as event subjects, and their events.

    The listed names are bounded by the markets, so they are broadcast (after
    a size check) into the event scan: only events naming a listed company
    reach the aggregation.
    """
    markets = listings.select("market").distinct()
    names = listings.where(F.col("company_name").isNotNull()).select("market", "company_name").distinct()
    small = broadcast_if_small(names)
    hits = (events.select("event_subject")
            .join(small, events["event_subject"] == small["company_name"], "inner")
            .groupBy("market", "company_name").agg(F.count(F.lit(1)).alias("n")))
    joined = markets.join(names.join(hits, ["market", "company_name"], "left"), "market", "left")
    return joined.groupBy("market").agg(
        F.count("company_name").alias("companies"),
        F.count("n").alias("covered"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("events"),
    )


def listed_company_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per market, how many listed companies appear as event subjects."""
    return coverage(newest_listings(spark, root), read_table(spark, root, "announcement_events"))


def name_mismatches(day: DataFrame, dir_df: DataFrame) -> DataFrame:
    """Event subject names that miss the directory exactly but match it after
    folding outer spaces and parenthesis width."""
    qual = day.where(F.col("news_type").isin(5, 6) & F.col("event_subject").isNotNull())
    per_name = qual.groupBy("event_subject").agg(F.count(F.lit(1)).alias("events"))
    names = dir_df.where(F.col("company_name").isNotNull()).select("company_name")
    exact_miss = per_name.join(broadcast_if_small(names), per_name["event_subject"] == names["company_name"], "left_anti")
    folded = names.groupBy(norm_company_name("company_name").alias("_norm")).agg(
        F.min("company_name").alias("matched_name"))
    return (exact_miss.join(broadcast_if_small(folded), norm_company_name("event_subject") == F.col("_norm"), "inner")
            .select("event_subject", "matched_name", "events"))


def listing_name_mismatch(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Event company names that differ from a listed name only by spacing or parenthesis width."""
    return name_mismatches(scan_day(read_table(spark, root, "landed_lines"), run_date), directory(spark, root))


def fuzzy_matches(subjects: DataFrame, dir_df: DataFrame) -> DataFrame:
    """Match company names to the directory exactly first, then by a folded
    key (width, spaces, letter case).  A folded key shared by several listed
    names matches the smallest of them; their tags are merged.

    Both sides are reduced to distinct names before matching, and the
    folded directory is bounded by the number of listed companies, so the
    match is a broadcast hash join after a size check.
    """
    names = subjects.where(F.col("event_subject").isNotNull()).groupBy("event_subject").agg(
        F.count(F.lit(1)).alias("events"), F.max("news_type").alias("news_type"))
    d = dir_df.where(F.col("company_name").isNotNull())
    folded = d.groupBy(fold_company_name("company_name").alias("_key")).agg(
        F.min("company_name").alias("matched_name"),
        F.sort_array(F.flatten(F.collect_list("tags"))).alias("tags"))
    exact = broadcast_if_small(d.select(F.col("company_name").alias("_exact"), F.col("tags").alias("_exact_tags")))
    j = (names.join(exact, names["event_subject"] == exact["_exact"], "left")
         .join(broadcast_if_small(folded), fold_company_name("event_subject") == F.col("_key"), "left"))
    method = (F.when(F.col("_exact").isNotNull(), F.lit("exact"))
              .when(F.col("matched_name").isNotNull(), F.lit("folded")).otherwise(F.lit("none")))
    tags = F.coalesce(F.col("_exact_tags"), F.col("tags"))
    return j.select(
        "event_subject",
        F.coalesce(F.col("_exact"), F.col("matched_name")).alias("matched_name"),
        method.alias("method"),
        tags.alias("tags"),
        listing_type_resolve(tags, "news_type").alias("subject_type"),
        "events",
    )


def fuzzy_listing_match(spark: SparkSession, root: str) -> DataFrame:
    """Every event company name of the landed days with its listed match,
    exact or after folding width, spaces and case, and the listing type it
    gives the digest."""
    return fuzzy_matches(landed_all_days(spark, root), directory(spark, root))


def misspelled_names(events: DataFrame, dir_df: DataFrame, max_distance: int = 2) -> DataFrame:
    """Event company names that miss the directory by 1 to ``max_distance`` characters, with the nearest listed names.

    Names are compared without outer spaces and with full-width parentheses.
    A name that is listed in this form is not misspelled.
    """
    written = (events.groupBy("event_subject").agg(F.count(F.lit(1)).alias("events"))
               .withColumn("text", norm_company_name("event_subject")).where("text != ''"))
    listed = dir_df.select("company_name", norm_company_name("company_name").alias("other")).where("other != ''")
    unlisted = written.join(listed, written["text"] == listed["other"], "left_anti")
    near = near_texts(unlisted.select("text"), listed.select(F.col("other").alias("text")), max_distance)
    nearest = (near.join(listed, "other").groupBy("text", "distance").agg(F.array_sort(F.collect_list("company_name")).alias("matched_names"))
               .groupBy("text").agg(F.min_by(F.struct("distance", "matched_names"), "distance").alias("best")))
    return unlisted.join(nearest, "text").select(
        "event_subject", F.col("best.distance").cast("int").alias("distance"), "best.matched_names", "events")


def misspelled_company_names(spark: SparkSession, root: str, max_distance: int = 2) -> DataFrame:
    """Company names of archived events that miss the listing directory by a few characters."""
    return misspelled_names(archived_events(spark, root), directory(spark, root), max_distance)


def periods(listings: DataFrame) -> DataFrame:
    """``market, company_name, valid_from, valid_to`` for each run of successive snapshots of a market that hold a name.

    ``valid_to`` is the first snapshot without the name, null while it is listed.
    """
    days = (listings.select("market", "dt").distinct()
            .withColumn("_nth", F.row_number().over(Window.partitionBy("market").orderBy("dt")))
            .withColumn("_next", F.lead("dt").over(Window.partitionBy("market").orderBy("dt"))))
    held = listings.where(F.col("company_name").isNotNull()).select("market", "company_name", "dt").distinct().join(F.broadcast(days), ["market", "dt"])
    nth_held = F.row_number().over(Window.partitionBy("market", "company_name").orderBy("dt"))
    return (held.withColumn("_run", F.col("_nth") - nth_held).groupBy("market", "company_name", "_run")
            .agg(F.min("dt").alias("valid_from"), F.max_by("_next", "dt").alias("valid_to")).drop("_run"))


def period_events(listed: DataFrame, events: DataFrame) -> DataFrame:
    """``listed`` periods with the events about the company within them, all and unfavourable ones.

    Events are counted per company and day before they meet the periods, so a
    company has no more rows to join than there are days.
    """
    daily = events.where(F.col("event_subject").isNotNull()).groupBy("event_subject", "dt").agg(
        F.count(F.lit(1)).alias("_events"), F.count_if(event_polarity("event_type") == UNFAVOURABLE).alias("_unfavourable"))
    inside = ((F.col("company_name") == F.col("event_subject")) & (F.col("dt") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("dt") < F.col("valid_to"))))
    return listed.join(daily, inside, "left").groupBy("market", "company_name", "valid_from", "valid_to").agg(
        F.coalesce(F.sum("_events"), F.lit(0)).alias("events"), F.coalesce(F.sum("_unfavourable"), F.lit(0)).alias("unfavourable"))


def listing_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each company was listed in each market, with the archived events of that time."""
    snapshots = tagged_union({tag: read_table(spark, root, name) for tag, name in MARKET_TABLES.items()})
    return period_events(periods(snapshots), archived_events(spark, root))
