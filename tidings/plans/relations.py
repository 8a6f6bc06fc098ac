"""Company relation graph from events: subject and counterparty ids linked
by an event are neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.labels import FAVOURABLE, UNFAVOURABLE, event_polarity
from tidings.operators.graph import connected_components, nearest_paths, nearest_sources, spread_scores
from tidings.operators.joins import broadcast_if_small
from tidings.plans.activity import negative_alerts
from tidings.plans.announcements import pairs
from tidings.plans.landing import archived_events, landed_all_days
from tidings.plans.listings import directory
from tidings.sources.tables import read_table


def _present(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def relation_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (every non-empty subject or object id) and edges (rows with both)."""
    nodes = (events.where(_present("subject_id")).select(F.col("subject_id").alias("node"))
             .unionByName(events.where(_present("object_id")).select(F.col("object_id").alias("node")))
             .distinct())
    edges = events.where(_present("subject_id") & _present("object_id")).select(
        F.col("subject_id").alias("src"), F.col("object_id").alias("dst"))
    return nodes, edges


def components(events: DataFrame) -> DataFrame:
    nodes, edges = relation_graph(events)
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("company_id"), "component", "size")


def company_relation_components(spark: SparkSession, root: str) -> DataFrame:
    """Each company with its connected cluster (smallest id) and the cluster size."""
    return components(read_table(spark, root, "announcement_events"))


def listed_nodes(events: DataFrame, dir_df: DataFrame) -> DataFrame:
    """Ids that some event row names with a listed company name, as subject
    or as counterparty."""
    names = broadcast_if_small(dir_df.where(F.col("company_name").isNotNull()).select("company_name"))
    subj = (events.where(_present("subject_id"))
            .join(names, events["event_subject"] == names["company_name"], "left_semi")
            .select(F.col("subject_id").alias("node")))
    obj = (events.where(_present("object_id"))
           .join(names, events["event_object"] == names["company_name"], "left_semi")
           .select(F.col("object_id").alias("node")))
    return subj.unionByName(obj).distinct()


def associated_listed(events: DataFrame, dir_df: DataFrame, max_hops: int = 3) -> DataFrame:
    nodes, edges = relation_graph(events)
    near = nearest_sources(nodes, edges, listed_nodes(events, dir_df), max_hops)
    return near.where(F.col("hops") >= 1).select(
        F.col("node").alias("company_id"), F.col("source").alias("listed_id"), F.col("hops").cast("int"))


def associated_listed_company(spark: SparkSession, root: str, max_hops: int = 3) -> DataFrame:
    """For each unlisted company, the nearest listed company through events."""
    return associated_listed(read_table(spark, root, "announcement_events"), directory(spark, root), max_hops)


def exposure(events: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per day and company: how many related companies have unfavourable lines, these lines, and the company with most.

    Lines are counted per company and day before they meet the relations, so
    each counts once however many events link two companies.  A relation is
    moved once for both directions.  Grouping by company first keeps the days
    of a relation side by side, which shortens what is shuffled.
    """
    linked = pairs(events).select(F.least("subject_id", "object_id").alias("a"), F.greatest("subject_id", "object_id").alias("b")).distinct()
    ways = [F.struct(F.col(x).alias("company_id"), F.col(y).alias("subject_id")) for x, y in ("ab", "ba")]
    related = linked.select(F.inline(F.array(*ways)))
    lines = negative_alerts(parsed, threshold=1).select("dt", "subject_id", "unfavourable")
    met = related.join(lines, "subject_id").groupBy("company_id", "dt").agg(
        F.count(F.lit(1)).alias("related"), F.sum("unfavourable").alias("unfavourable"),
        F.min(F.struct(-F.col("unfavourable"), "subject_id")).alias("_worst"))
    return met.select("dt", "company_id", "related", "unfavourable", F.col("_worst.subject_id").alias("worst_id"))


def counterparty_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Companies exposed each day to unfavourable events at companies they have dealings with."""
    return exposure(read_table(spark, root, "announcement_events"), landed_all_days(spark, root))


def weighted_links(events: DataFrame) -> DataFrame:
    """``src, dst, weight``: each two different companies that events name together, with the number of these events."""
    return (relation_graph(events)[1].where("src != dst").groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def listed_relation_path(spark: SparkSession, root: str) -> DataFrame:
    """The companies through which each unlisted company is tied to its nearest listed one, however far that is."""
    events = archived_events(spark, root)
    return nearest_paths(weighted_links(events), listed_nodes(events, directory(spark, root))).select(
        F.col("node").alias("company_id"), F.col("source").alias("listed_id"), "hops", "path", F.col("weights").alias("link_lines"))


def sentiment(events: DataFrame, damping: float = 0.5) -> DataFrame:
    """``company_id, own, score``: good less bad news as a share of a company's events, spread over its relations."""
    news = event_polarity("event_type")
    subjects = events.where(_present("subject_id")).groupBy(F.col("subject_id").alias("node")).agg(
        ((F.count_if(news == FAVOURABLE) - F.count_if(news == UNFAVOURABLE)) / F.count(F.lit(1))).alias("own"))
    own = relation_graph(events)[0].join(subjects, "node", "left").select("node", F.coalesce("own", F.lit(0.0)).alias("own"))
    return spread_scores(own, weighted_links(events), damping).withColumnRenamed("node", "company_id")


def relation_sentiment(spark: SparkSession, root: str, damping: float = 0.5) -> DataFrame:
    """Each company scored by its own news and, fading with distance, by that of the companies it deals with."""
    return sentiment(read_table(spark, root, "announcement_events"), damping)
