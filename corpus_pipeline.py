"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, stored as
Parquet.  All stages but the last return documents with their columns.

    python -c "import corpus_pipeline, pyspark.sql as s; corpus_pipeline.run(
        s.SparkSession.builder.getOrCreate(), '/data/tables').write.parquet('/data/out/sequences')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.llm.jaccard import one_of_each
from tidings.llm.languages import fit_dictionaries, keep_identified
from tidings.llm.mixing import mix_texts
from tidings.llm.packing import pack, token_pieces
from tidings.llm.repeats import cut_repeats
from tidings.llm.stored import stored
from tidings.llm.tokens import vocabulary
from tidings.sources.tables import read_table


#: Documents are long, so fewer of them than usual go to a Python worker at a time.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Keep the memory of Python workers low in this session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those that fit none for sure go."""
    small_batches(spark)
    return keep_identified(docs, fit_dictionaries(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that 80 % of their 5-word shingles link."""
    small_batches(spark)
    return one_of_each(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of 50 words and more that an earlier document has."""
    small_batches(spark)
    return cut_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in the shares that their sources should have."""
    return mix_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 1024 tokens."""
    small_batches(spark)
    pieces = stored(token_pieces(docs, vocabulary()), "pieces")
    return pack(pieces, ["doc_id", "piece", "start", "ids"])


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
