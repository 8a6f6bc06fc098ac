"""License scans: ordered signature rules over a document's words.

A rule is a regular expression over the lower-case words of a text, a label
and a rank.  Rules run only when the text has one of their keywords.  Where
detections overlap, the better rank wins: a detection that lies inside a
better one is dropped, so "gnu lesser general public license version 3"
gives one label instead of three.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.sources.tables import read_table

#: Phrases that always count, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licenses with versions: label, keywords, full name, short name, versions.
VERSIONED = (
    ("gpl", "gnu gpl", "gnu (?:general public license|gpl)", "gpl", "1.0 2.0 3.0"),
    ("lgpl", "gnu lgpl", "gnu (?:lesser|library) general public license", "lgpl", "2.0 2.1 3.0"),
    ("agpl", "affero agpl", "(?:gnu )?affero general public license", "agpl", "1.0 3.0"),
    ("gfdl", "gnu gfdl fdl", "gnu free documentation license", "g?fdl", "1.1 1.2 1.3"),
    ("apache", "apache asl", "apache (?:software )?license", "(?:apache|asl)", "1.0 1.1 2.0"),
    ("mpl", "mozilla mpl", "mozilla public license", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse epl", "eclipse public license", "epl", "1.0 2.0"),
    ("eupl", "european eupl", "european union public licen[cs]e", "eupl", "1.0 1.1 1.2"),
    ("cddl", "common cddl", "common development and distribution license", "cddl", "1.0 1.1"),
    ("cpl", "common cpl", "common public license", "cpl", "1.0"),
    ("osl", "open osl", "open software license", "osl", "1.0 2.0 2.1 3.0"),
    ("afl", "academic afl", "academic free license", "afl", "1.1 1.2 2.0 2.1 3.0"),
    ("artistic", "artistic", "artistic license", "artistic", "1.0 2.0"),
    ("lppl", "latex lppl", "latex project public license", "lppl", "1.0 1.1 1.2 1.3"),
    ("ofl", "sil ofl", "sil open font license", "ofl", "1.0 1.1"),
    ("bsl", "boost bsl", "boost software license", "bsl", "1.0"),
    ("odbl", "database odbl", "open (?:data commons open )?database license", "odbl", "1.0"),
    ("cc0", "creative cc0 cc", "(?:creative commons|cc) zero", "cc0", "1.0"),
    ("cc-by", "creative cc", "creative commons attribution", "cc by", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "creative cc", "creative commons attribution share ?alike", "cc by sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "creative cc", "creative commons attribution non ?commercial", "cc by nc", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "creative cc", "creative commons attribution no ?deriv(?:ative)?s", "cc by nd", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", "creative cc", "creative commons attribution non ?commercial share ?alike", "cc by nc sa",
     "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", "creative cc", "creative commons attribution non ?commercial no ?deriv(?:ative)?s", "cc by nc nd",
     "1.0 2.0 2.5 3.0 4.0"),
)

#: Sentences of license texts and notices, and names without versions: label, keyword, words.
NOTICES = (
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause) bsd license|bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised|3 clause) bsd license|bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:original|4 clause) bsd license|bsd 4 clause"),
    ("bsd", "bsd", "bsd licen[cs]ed?"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("isc", "isc", "isc license"),
    ("zlib", "warranty", "without any express or implied warranty in no event will the authors be held liable"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ncsa", "ncsa", "ncsa open source license"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("python", "python", "python software foundation license"),
    ("openssl", "openssl", "openssl license"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("public-domain", "domain", "(?:released|dedicated|placed) (?:in|into|to) the public domain"),
    ("beerware", "beerware", "beerware license"),
    ("x11", "x11", "x11 license"),
)

#: Licenses whose SPDX ids have no version to choose: label and the id's words.
TAGGED = (
    ("mit", "mit"), ("mit-0", "mit 0"), ("0bsd", "0bsd"), ("bsd-2-clause", "bsd 2 clause"), ("bsd-3-clause", "bsd 3 clause"),
    ("bsd-4-clause", "bsd 4 clause"), ("isc", "isc"), ("zlib", "zlib"), ("unlicense", "unlicense"), ("wtfpl", "wtfpl"), ("ncsa", "ncsa"),
    ("postgresql", "postgresql"), ("python", "(?:python|psf) 2 0"), ("openssl", "openssl"), ("ms-pl", "ms pl"), ("ms-rl", "ms rl"),
    ("beerware", "beerware"), ("x11", "x11"),
)

LATER = "(?: of the license)?(?: or)?(?: at your option)?(?: any)? (?:later|newer)(?: version)?"

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


class Rule(NamedTuple):
    """``rank`` orders rules, 0 first; ``certainty`` is the score that a detection gives.

    If ``pattern`` has a group, the detection is what the group matches.
    """

    label: str
    rank: int
    certainty: float
    pattern: re.Pattern[bytes]


class Detection(NamedTuple):
    """A rule's match: ``words`` words from ``first_word``, counted from 0."""

    label: str
    base: bool
    first_word: int
    words: int
    certainty: float


def _rule(label: str, rank: int, certainty: float, expression: str) -> Rule:
    """A rule whose ``expression`` matches whole words that stand between single spaces."""
    return Rule(label, rank, certainty, re.compile(f"(?<= )(?:{expression})(?= )".encode()))


BASE_RULES = tuple(_rule(label, 0, 0.7, phrase) for phrase, label in BASE_PHRASES.items())
BASE_KEYWORDS = frozenset(phrase.split()[0].encode() for phrase in BASE_PHRASES)


@lru_cache(maxsize=1)
def rules() -> dict[bytes, list[Rule]]:
    """The rules that each keyword admits.

    A version of a license has five rules: its SPDX tag and its name, each
    also with "or later", and its short name.  One more finds the name alone.
    A short name may be joined to what follows it, as in "GPL3" or "GPLv3".
    Ids without versions count anywhere in a tag like "Apache-2.0 OR MIT".
    """
    found: dict[bytes, list[Rule]] = {}
    for label, keyword, words in NOTICES:
        found.setdefault(keyword.encode(), []).append(_rule(label, 2, 1.0, words))
    versioned = "|".join(label.replace("-", " ") for label, *_ in VERSIONED)
    tagged = "|".join(words for _, words in TAGGED)
    others = f"(?:(?:(?:{versioned}) [0-9] [0-9](?: only| or later)?|{tagged}) (?:or|and) )*"
    found[b"spdx"] = [_rule(label, 1, 1.0, f"spdx license identifier {others}({words})") for label, words in TAGGED]
    for label, keywords, name, short, versions in VERSIONED:
        own = [_rule(label, 5, 0.8, name)]
        admitting = {*keywords.split()}
        for version in versions.split():
            major, minor = version.split(".")
            number = f"(?:version |ver |v ?)?{major}" + ("(?: 0)?(?! [0-9])" if minor == "0" else f" {minor}")
            tag = f"spdx license identifier {label.replace('-', ' ')} {major} {minor}"
            own += [_rule(f"{label}-{version}-or-later", 0, 1.0, f"{tag} or later"),
                    _rule(f"{label}-{version}", 1, 1.0, f"{tag}(?: only)?"),
                    _rule(f"{label}-{version}-or-later", 2, 1.0, f"{name}(?: license| international)* {number}{LATER}"),
                    _rule(f"{label}-{version}", 3, 0.95, f"{name}(?: license| international)* {number}"),
                    _rule(f"{label}-{version}", 4, 0.9, f"{short} ?{number}")]
            admitting |= {k + joined for k in keywords.split() for joined in (major, f"v{major}", "v", "ver", "version")}
        for keyword in admitting:
            found.setdefault(keyword.encode(), []).extend(own)
    return found


def scan(text: str | None) -> tuple[int, list[Detection]]:
    """The number of words of ``text``, and its detections in the order of their places.

    Base phrases are always kept.  Of the others, one that lies inside a
    detection of a better rank, or of the same rank and longer, is dropped.
    """
    words = (text or "").encode("utf-8", "replace").translate(_PLAIN).split()
    keywords = rules().keys() & words
    if not keywords and BASE_KEYWORDS.isdisjoint(words):
        return len(words), []
    plain = b" " + b" ".join(words) + b" "

    spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 0x20)

    def places(rule: Rule) -> Iterator[tuple[int, int]]:
        """The first word and the number of words of each match."""
        spans = np.array([m.span(rule.pattern.groups) for m in rule.pattern.finditer(plain)]).reshape(-1, 2)
        starts, ends = np.searchsorted(spaces, spans).T
        return zip((starts - 1).tolist(), (ends - starts + 1).tolist())

    kept: list[Detection] = []
    widest: list[tuple[int, int]] = []  # first and last word of kept ones that lie in no other: both ascend
    admitted = {rule: None for keyword in sorted(keywords) for rule in rules()[keyword]}
    matches = [(rule, first, length) for rule in admitted for first, length in places(rule)]
    for rule, first, length in sorted(matches, key=lambda m: (m[0].rank, -m[2], m[1], m[0].label)):
        last = first + length - 1
        at = bisect_right(widest, first, key=itemgetter(0))
        if not at or widest[at - 1][1] < last:
            kept.append(Detection(rule.label, False, first, length, rule.certainty))
            at = bisect_left(widest, first, key=itemgetter(0))
            widest[at:bisect_right(widest, last, lo=at, key=itemgetter(1))] = [(first, last)]
    kept += [Detection(r.label, True, first, length, r.certainty) for r in BASE_RULES for first, length in places(r)]
    return len(words), sorted(kept, key=lambda d: (d.first_word, d.words, d.label))


def license_scan(text: Column) -> Column:
    """:func:`scan` of each text as a struct ``(n_words, detections)``; a null text has no words."""
    @F.pandas_udf("n_words long, detections array<struct<label string, base boolean, first_word long, words long, certainty double>>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(n, [d._asdict() for d in found]) for n, found in map(scan, texts)], columns=["n_words", "detections"])
    return scanned(text)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that each document names.

    ``n_base, first_word, last_word`` and ``base_labels`` tell of the base
    phrases only; ``labels`` has the labels of all rules.  ``score`` is the
    certainty of the best detection, 0 without any.
    """
    found = read_table(spark, root, "documents").select("doc_id", license_scan("text").alias("scan")).select(
        "doc_id", "scan.n_words", "scan.detections", F.filter("scan.detections", lambda d: d["base"]).alias("base"))

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"), labels(F.col("base")).alias("base_labels"),
        labels(F.col("detections")).alias("labels"), F.coalesce(F.array_max("detections.certainty"), F.lit(0.0)).alias("score"),
        "detections")
