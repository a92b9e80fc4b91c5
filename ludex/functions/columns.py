"""Column expressions for the catalogue model.

Every function returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the expressions stay inside whole-stage code generation. None of
them depends on session settings such as ANSI mode: casts that may fail use
the ``try_`` variants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.lookups import (
    DEFAULT_TIER,
    FREE_PRICE_LABEL,
    NO_DATA_RANGE,
    OWNER_TIERS,
    PRICE_BANDS,
    RELEASE_DATE_FORMAT,
    REMOVED_MARKER,
    TIER_OF_RANGE,
    TOP_PRICE_LABEL,
    owner_ranges,
)

# A plain decimal number as text: optional sign, digits with an optional
# fraction (or a bare fraction), surrounding blanks allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def owners_tier(c: str | Column) -> Column:
    """Owner tier 1-6 of a range text; unknown text and NULL give tier 1."""
    c = col_of(c)
    expr = None
    for tier_id in sorted({t for t in TIER_OF_RANGE.values() if t != DEFAULT_TIER}):
        texts = [r for r, t in TIER_OF_RANGE.items() if t == tier_id]
        cond = c.isin(texts)
        expr = F.when(cond, F.lit(tier_id)) if expr is None else expr.when(cond, F.lit(tier_id))
    return expr.otherwise(F.lit(DEFAULT_TIER)).cast("int")


def owners_midpoint(c: str | Column) -> Column:
    """Midpoint of one of the 13 known range texts; anything else gives 0."""
    c = col_of(c)
    expr = None
    for text, lo, hi in owner_ranges():
        mid = F.lit((lo + hi) // 2).cast("long")
        expr = F.when(c == text, mid) if expr is None else expr.when(c == text, mid)
    return expr.otherwise(F.lit(0).cast("long"))


def tier_rows() -> list[tuple[int, str, int, int]]:
    return [tuple(t) for t in OWNER_TIERS]


def price_bucket(c: str | Column) -> Column:
    """Labelled price band, first match wins; upper bounds are inclusive.

    A price of 0 is free, negative prices fall in the lowest paid band and a
    NULL price lands in the top band.
    """
    c = col_of(c)
    expr = F.when(c == 0, F.lit(FREE_PRICE_LABEL))
    for bound, label in PRICE_BANDS:
        expr = expr.when(c <= bound, F.lit(label))
    return expr.otherwise(F.lit(TOP_PRICE_LABEL))


def review_total(pos: str | Column, neg: str | Column) -> Column:
    """positive + negative, widened to bigint; NULL if either is NULL."""
    return col_of(pos).cast("long") + col_of(neg).cast("long")


def positive_share(pos: str | Column, neg: str | Column) -> Column:
    """positive / (positive + negative) as double; NULL for 0 or NULL totals."""
    return F.try_divide(col_of(pos).cast("double"), review_total(pos, neg).cast("double"))


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round a double to ``digits`` places, halves away from zero.

    Scaling first rounds the binary value itself (1.005 gives 1.0), which is
    what a double-precision engine computes; rounding the decimal text form
    would give 1.01.
    """
    scale = float(10**digits)
    c = col_of(c).cast("double")
    if digits == 0:
        return F.round(c, 0)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def is_decimal_text(c: str | Column) -> Column:
    return col_of(c).rlike(DECIMAL_TEXT)


def decimal_text_to_float(c: str | Column) -> Column:
    """A decimal number written as text, as float; other text gives NULL."""
    c = col_of(c)
    return F.when(is_decimal_text(c), c.try_cast("float"))


def decimal_text_to_int(c: str | Column) -> Column:
    """A decimal number written as text, truncated toward zero to int.

    '3.7' gives 3 and '-3.7' gives -3; text that is not a plain decimal number,
    or whose value is outside the int range, gives NULL.
    """
    c = col_of(c)
    as_decimal = F.trim(c).try_cast("decimal(38,18)")
    return F.when(is_decimal_text(c), as_decimal.try_cast("int"))


def parse_release_date(c: str | Column) -> Column:
    """Parse 'MMM d, yyyy' (English month abbreviations); anything else NULL."""
    return F.try_to_date(col_of(c), RELEASE_DATE_FORMAT)


def release_year(c: str | Column) -> Column:
    return F.year(col_of(c)).cast("long")


def is_listed_name(c: str | Column) -> Column:
    """Name present and not marked delisted in any letter case."""
    c = col_of(c)
    return c.isNotNull() & ~F.lower(c).contains(REMOVED_MARKER.lower())


def has_known_owner_range(c: str | Column) -> Column:
    """Owner range present and not the no-data range."""
    c = col_of(c)
    return c.isNotNull() & (c != NO_DATA_RANGE)


def usable_labels(c: str | Column) -> Column:
    """The array's elements that are neither NULL nor empty, repeats kept."""
    return F.filter(col_of(c), lambda x: x.isNotNull() & (x != ""))


def labels_text(c: str | Column, sep: str = ",") -> Column:
    """Join a label array into delimited text; NULL elements are skipped."""
    return F.array_join(col_of(c), sep)


def labels_from_text(c: str | Column, sep: str = ",") -> Column:
    """Split delimited label text back into an array ('' gives [''])."""
    return F.split(col_of(c), sep.replace("\\", "\\\\").replace("|", "\\|"), -1)


def dump_day(c: str | Column) -> Column:
    """The YYYY-MM-DD date inside a landed dump file's path."""
    return F.try_to_date(F.regexp_extract(col_of(c), r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
