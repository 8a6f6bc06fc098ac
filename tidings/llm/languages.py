"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each
language's dictionary is raw text from a bounded sample of labelled rows; a
text is compressed with every dictionary and goes to the language that gives
the smallest result.  When the runner-up is nearly as small, the answer is
uncertain and the caller may reject the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.ranking import top_k_per_group
from tidings.sources.tables import read_table

#: The labelled rows sampled per language, and the characters used of each.
SAMPLE_TEXTS = 256
SAMPLE_CHARS = 256
#: Texts are compressed in pieces of so many bytes, so that the dictionary counts throughout a long text.
PIECE_BYTES = 4096
LEVEL = 5
#: Below this difference between the smallest and the next result a text counts as uncertain.
NARROW = 0.002
UNKNOWN = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")


def _plain(text: str) -> bytes:
    """Lower-case words with one space between them, in UTF-8."""
    return _NO_LETTERS.sub(" ", text.lower()).encode("utf-8", "replace")


def fit_dictionaries(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary for each ``lang`` of ``labelled`` (columns ``text, lang``).

    At most ``texts`` different texts of a language, chosen by a hash, give
    ``chars`` characters each, so the dictionaries stay small however many
    rows there are.  The hash also chooses where in its text a piece begins,
    so that a header which many texts share does not fill the dictionary.
    Rows without a language or without letters teach nothing.
    """
    rows = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .select("lang", "text", F.xxhash64("text").alias("draw")))
    begin = F.pmod("draw", F.greatest(F.char_length("text") - chars + 1, F.lit(1))).cast("int") + 1
    piece = F.substring(F.col("text"), begin, F.lit(chars))
    # A piece without letters gives way to the one at the text's first letter.
    lettered = F.when(piece.rlike(r"\p{L}"), piece).otherwise(F.regexp_extract("text", rf"(?s)\p{{L}}.{{0,{chars - 1}}}", 0))
    rows = rows.select("lang", "draw", lettered.alias("text")).distinct()
    sample = top_k_per_group(rows, ["lang"], [F.col("draw"), F.col("text")], texts).orderBy("lang", "rank").collect()
    found: dict[str, bytes] = {}
    for row in sample:
        found[row["lang"]] = found.get(row["lang"], b"") + _plain(row["text"]) + b" "
    return found


def language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct ``(lang, margin)`` for each text.

    ``margin`` (0 to 1) is the share by which the best result is smaller than
    the next; equal results go to the language that sorts first.  A null text
    or one without letters is ``und`` with margin 0, as is every text when no
    language was learned.  With a single language the margin is 1.
    """
    ordered = dict(sorted(dictionaries.items()))

    @F.pandas_udf("lang string, margin double")
    def smallest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = {
            name: zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
                data, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for name, data in ordered.items()}

        def one(text: str | None) -> tuple[str, float]:
            if text is None or not compressors:
                return UNKNOWN, 0.0
            plain = _plain(text)
            pieces = [plain[i:i + PIECE_BYTES] for i in range(0, max(1, len(plain)), PIECE_BYTES)]
            sizes = sorted((sum(len(c.compress(p)) for p in pieces), name) for name, c in compressors.items())
            best, after = sizes[0], sizes[1:2]
            return best[1], 1 - best[0] / after[0][0] if after else 1.0

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang", "margin"])

    return smallest(F.when(text.rlike(r"\p{L}"), text))


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], narrow: float = NARROW) -> DataFrame:
    """The rows of ``docs`` whose text has a language that is certain enough."""
    found = docs.withColumn("__found", language(F.col("text"), dictionaries))
    return found.where((F.col("__found.lang") != UNKNOWN) & (F.col("__found.margin") >= narrow)).drop("__found")


def learners() -> Column:
    """True for the documents that may teach; a fixed quarter is held out by a checksum of ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 != 2, F.lit(True))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from the labelled documents that are not held out."""
    docs = read_table(spark, root, "documents")
    dictionaries = fit_dictionaries(docs.where(learners()))
    found = docs.select("doc_id", (~learners()).alias("held_out"), language(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.margin").alias("score"))
