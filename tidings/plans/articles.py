"""Article text: clause splitting and clause statistics.

A clause is a fragment of a line between full-width commas, ideographic full
stops and full-width colons.  ASCII punctuation does not split.  Fragments
are never trimmed, and empty fragments are kept by the split itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.clauses import CLAUSE_DELIMITERS, split_clauses
from tidings.sources.tables import read_table
from tidings.sources.textfiles import read_text_lines, write_text_lines

_SPLIT = "[" + CLAUSE_DELIMITERS + "]"


def clauses(lines: DataFrame) -> DataFrame:
    return split_clauses(lines, "line", keep=("doc_id", "line_no"))


def clause_split(spark: SparkSession, root: str) -> DataFrame:
    """One row per clause of every article line, with its position."""
    return clauses(read_table(spark, root, "article_lines"))


def run_clause_split(spark: SparkSession, text_in: str, text_out: str, files: int = 5) -> DataFrame:
    """The file job: read text one row per line (blank lines included), split
    into clauses and write them as plain lines spread over ``files`` files."""
    lines = read_text_lines(spark, text_in)
    out = split_clauses(lines, "value", out="value").select("value")
    write_text_lines(out, text_out, files=files)
    return out


def frequency(lines: DataFrame) -> DataFrame:
    c = clauses(lines).where(F.col("clause") != "")
    return c.groupBy("clause").agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("doc_id").alias("docs"))


def clause_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and documents of each distinct non-empty clause."""
    return frequency(read_table(spark, root, "article_lines"))


def per_doc(lines: DataFrame) -> DataFrame:
    """Per article: lines, blank lines, non-empty clauses and characters,
    computed per line without exploding clauses."""
    non_empty = F.size(F.filter(F.split(F.col("line"), _SPLIT, -1), lambda x: x != ""))
    blank = F.col("line").rlike("\\A[ 　]*\\z")
    return lines.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.sum(non_empty).cast("bigint").alias("clauses"),
        F.sum(F.char_length("line")).cast("bigint").alias("chars"),
    )


def clause_counts_per_doc(spark: SparkSession, root: str) -> DataFrame:
    """Line, blank-line, clause and character counts per article."""
    return per_doc(read_table(spark, root, "article_lines"))
