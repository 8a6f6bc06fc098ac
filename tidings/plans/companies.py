"""Company status records: ranking, current status, summaries and scores.

Status records come from exported CSV files: ``company_id``, ``status``,
``pub_date`` and ``score``, all text.  A record is *active* when its status
contains 存续.  Records rank active first, then by publication date, score
and status, each descending as text by code point with NULL last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.labels import ACTIVE_KEYWORD, UNFAVOURABLE, event_polarity, keyword_priority_flag, substring_position
from tidings.functions.text import trim_spaces
from tidings.operators.ranking import first_by_struct, row_number_spread
from tidings.sources.csvfiles import read_csv_with_header, write_single_csv
from tidings.sources.tables import read_table

RECORD_COLUMNS = ("company_id", "status", "pub_date", "score")


def is_active(status: Column | str = "status") -> Column:
    """True when the status contains the active keyword; NULL status is not active."""
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(c.contains(ACTIVE_KEYWORD), F.lit(False))


def status_order() -> list[Column]:
    """Ranking order of status records within a company."""
    return [
        is_active().desc(),
        F.col("pub_date").desc_nulls_last(),
        F.col("score").desc_nulls_last(),
        F.col("status").desc_nulls_last(),
    ]


def rank_status_records(scores: DataFrame) -> DataFrame:
    """Every record with ``rk``, its place in its company's ranking.

    The ranking order covers all four columns, so only identical records tie;
    the numbering is spread over many tasks even for a company holding a large
    share of the records.
    """
    return row_number_spread(scores.select(*RECORD_COLUMNS), "company_id", [is_active(), F.col("pub_date")], status_order())


def current_status(scores: DataFrame) -> DataFrame:
    """Each company's first-ranked record (NULL company_id is one company).

    A ``max`` over (active, pub_date, score, status): NULL fields compare
    lowest, which is the ranking's NULL-last descending order.  Aggregated
    partially per task, so no company's records meet in a single task.
    """
    return first_by_struct(
        scores,
        ["company_id"],
        [is_active(), F.col("pub_date"), F.col("score"), F.col("status")],
        ["status", "pub_date", "score"],
    ).select(*RECORD_COLUMNS)


def company_status_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rank every status record of the ``company_scores`` table."""
    return rank_status_records(read_table(spark, root, "company_scores"))


def run_status_ranking(spark: SparkSession, csv_in: str, csv_out: str, mode: str = "errorifexists") -> DataFrame:
    """The ranking job over files: read CSV with a header (all text), rank,
    write one CSV file with a header; by default fail if ``csv_out`` exists."""
    ranked = rank_status_records(read_csv_with_header(spark, csv_in))
    write_single_csv(ranked, csv_out, mode=mode)
    return ranked


def current_company_status(spark: SparkSession, root: str) -> DataFrame:
    """Each company's current record."""
    return current_status(read_table(spark, root, "company_scores"))


def status_summary(scores: DataFrame) -> DataFrame:
    return scores.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_active()).alias("active_records"),
        F.countDistinct("status").alias("statuses"),
        F.min("pub_date").alias("first_date"),
        F.max("pub_date").alias("last_date"),
    )


def company_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per company: records, active records, distinct statuses, first and last date."""
    return status_summary(read_table(spark, root, "company_scores"))


def numeric_score(score: Column | str = "score") -> Column:
    """The score as a double when it is digits with optional decimals, else NULL."""
    c = F.col(score) if isinstance(score, str) else score
    return F.when(c.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), c.cast("double"))


def scores_by_status(scores: DataFrame) -> DataFrame:
    s = scores.select(trim_spaces("status").alias("status"), "company_id", numeric_score().alias("_score"))
    return s.groupBy("status").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("company_id").alias("companies"),
        F.count("_score").alias("scored"),
        F.avg("_score").alias("avg_score"),
    )


def score_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Average numeric score per registry status (status trimmed of ASCII spaces)."""
    return scores_by_status(read_table(spark, root, "company_scores"))


def status_priority_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each record with the position of 存续 in its status and its priority flag."""
    scores = read_table(spark, root, "company_scores")
    return scores.select(
        "company_id", "status", substring_position("status").alias("position"),
        keyword_priority_flag("status").alias("flag"),
    )


def profile(scores: DataFrame, events: DataFrame) -> DataFrame:
    """Current record of each company with its event counts.

    Events are counted per subject first (map-side combined), so the join
    meets one row per company on each side.
    """
    counts = events.groupBy(F.col("subject_id").alias("company_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(event_polarity("event_type") == F.lit(UNFAVOURABLE)).alias("unfavourable"),
    )
    cur = current_status(scores.where(F.col("company_id").isNotNull()))
    return (cur.join(counts, "company_id", "left")
            .select("company_id", F.col("status").alias("current_status"),
                    F.col("pub_date").alias("current_pub_date"),
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                    F.coalesce("unfavourable", F.lit(0)).cast("bigint").alias("unfavourable")))


def company_profile(spark: SparkSession, root: str) -> DataFrame:
    """Current status of each company with its event and unfavourable-event counts."""
    return profile(read_table(spark, root, "company_scores"), read_table(spark, root, "announcement_events"))


def record_date(text: Column | str = "pub_date") -> Column:
    """The date of ``yyyy-MM-dd``, ``yyyy/M/d`` or ``yyyyMMdd`` text, NULL for other text and days that do not exist."""
    c = F.col(text) if isinstance(text, str) else text
    dashed = (F.when(c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c)
              .when(c.rlike(r"\A[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"), F.replace(c, F.lit("/"), F.lit("-")))
              .when(c.rlike(r"\A[0-9]{8}\z"), F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))))
    return dashed.try_cast("date")


def status_periods(scores: DataFrame) -> DataFrame:
    """Each company's status periods without gaps: ``company_id, status, valid_from, valid_to``.

    Of several records on one date the active one holds, then the greatest
    score and status.  One row per company and date reaches the windows, so a
    company with many records does not fill a task.
    """
    dated = scores.withColumn("valid_from", record_date()).where("company_id is not null and status is not null and valid_from is not null")
    daily = first_by_struct(dated, ["company_id", "valid_from"], [is_active(), F.col("score"), F.col("status")], ["status"])
    by_date = Window.partitionBy("company_id").orderBy("valid_from")
    changed = daily.withColumn("_before", F.lag("status").over(by_date)).where("_before is null or _before != status")
    return changed.select("company_id", "status", "valid_from", F.lead("valid_from").over(by_date).alias("valid_to"))


def company_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Each company's history of status periods."""
    return status_periods(read_table(spark, root, "company_scores"))
