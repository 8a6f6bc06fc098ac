"""Text cleaning and strict parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that break a line-per-record landing file: line feed,
# carriage return and the field separator U+0001.
LANDING_BREAKERS = "\n\r\x01"

# Marker written for NULL in landed text.
NULL_TEXT = "\\N"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_delimiters(col: Column | str) -> Column:
    """Delete line feeds, carriage returns and U+0001; NULL stays NULL."""
    return F.translate(_c(col), LANDING_BREAKERS, "")


def null_marker(col: Column | str) -> Column:
    """Map the landing NULL marker ``\\N`` to NULL, keep every other value."""
    c = _c(col)
    return F.when(c == F.lit(NULL_TEXT), F.lit(None).cast("string")).otherwise(c)


def strict_long(col: Column | str) -> Column:
    """Optional minus sign and decimal digits fitting 64 bits, else NULL.

    ``try_cast`` alone would accept ``' 5'`` or ``'5.0'``; the anchored pattern
    rejects them and ``try_cast`` rejects values out of range.
    """
    c = _c(col)
    return F.when(c.rlike(r"\A-?[0-9]+\z"), c.try_cast("bigint"))


def strict_int(col: Column | str) -> Column:
    """Like :func:`strict_long` for 32-bit integers."""
    c = _c(col)
    return F.when(c.rlike(r"\A-?[0-9]+\z"), c.try_cast("int"))


def trim_spaces(col: Column | str, chars: str = " ") -> Column:
    """Remove leading and trailing characters from ``chars`` (ASCII space by default)."""
    return F.btrim(_c(col), F.lit(chars))


def norm_company_name(col: Column | str) -> Column:
    """Fold the spelling variants of a company name: outer ASCII and
    ideographic spaces removed, half-width parentheses made full-width."""
    return F.translate(trim_spaces(col, " 　"), "()", "（）")


# Width folding: full-width ASCII forms U+FF01..U+FF5E map to U+0021..U+007E
# (a fixed offset), and the ideographic space U+3000 maps to a space.
FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "\u3000"
HALF_WIDTH = "".join(chr(c) for c in range(0x21, 0x7F)) + " "


def fold_company_name(col: Column | str) -> Column:
    """Matching key of a company name: full-width forms folded to half width,
    every space removed and Latin letters lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    folded = F.translate(c, FULL_WIDTH, HALF_WIDTH)
    return F.lower(F.regexp_replace(folded, "\\s+", ""))


def url_host(col: Column | str) -> Column:
    """Host of a URL: outer spaces removed, text after the first ``://`` up to
    the next ``/``, lower-cased; ``''`` when there is no ``://``."""
    c = trim_spaces(col)
    at = F.instr(c, "://")
    rest = F.substr(c, at + F.lit(3))
    return F.when(at > 0, F.lower(F.substring_index(rest, "/", 1))).otherwise(F.lit(""))


def array_to_text(col: Column | str) -> Column:
    """Render an array as ``[a, b]`` (``[]`` when empty) so a CSV can hold it."""
    return _c(col).cast("string")
