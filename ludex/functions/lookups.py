"""Lookup constants of the catalogue's data model.

These values define how owner-range texts map to tiers and midpoints and how
prices are banded; they must stay exactly as written, since reports and
quality checks match on the exact text.
"""

from __future__ import annotations

# Bounds of the store's owner-count ranges. Consecutive bounds form the 13
# known range texts "low - high"; matching is by exact text.
OWNER_RANGE_BOUNDS = (
    0,
    20000,
    50000,
    100000,
    200000,
    500000,
    1000000,
    2000000,
    5000000,
    10000000,
    20000000,
    50000000,
    100000000,
    200000000,
)

# The range text that means "no owner data"; staging drops it.
NO_DATA_RANGE = "0 - 0"


def owner_ranges() -> list[tuple[str, int, int]]:
    """The 13 known ranges as (text, low, high), in ascending order."""
    pairs = zip(OWNER_RANGE_BOUNDS[:-1], OWNER_RANGE_BOUNDS[1:])
    return [(f"{lo} - {hi}", lo, hi) for lo, hi in pairs]


def accepted_owner_ranges() -> list[str]:
    """Texts the staging quality check accepts: the no-data range plus the 13."""
    return [NO_DATA_RANGE] + [text for text, _, _ in owner_ranges()]


# Owner tiers: (tier_id, tier_label, range_min, range_max).
OWNER_TIERS = (
    (1, "No Data", 0, 0),
    (2, "Niche", 0, 20000),
    (3, "Small", 20000, 50000),
    (4, "Medium", 50000, 100000),
    (5, "Large", 100000, 500000),
    (6, "Blockbuster", 500000, 200000000),
)

# Tier of each known range text; any other text (or NULL) is tier 1.
TIER_OF_RANGE = {
    "0 - 0": 1,
    "0 - 20000": 2,
    "20000 - 50000": 3,
    "50000 - 100000": 4,
    "100000 - 200000": 5,
    "200000 - 500000": 5,
    "500000 - 1000000": 6,
    "1000000 - 2000000": 6,
    "2000000 - 5000000": 6,
    "5000000 - 10000000": 6,
    "10000000 - 20000000": 6,
    "20000000 - 50000000": 6,
    "50000000 - 100000000": 6,
    "100000000 - 200000000": 6,
}
DEFAULT_TIER = 1

# Price bands: (inclusive upper bound, label), first match wins. A price of
# exactly 0 is "free"; anything above the last bound, and NULL, is the top band.
# The circled digits make text order equal price order; the dashes are U+2013.
FREE_PRICE_LABEL = "① Free (= $0)"
PRICE_BANDS = (
    (5, "② $0.01 – $5"),
    (10, "③ $5 – $10"),
    (20, "④ $10 – $20"),
    (30, "⑤ $20 – $30"),
    (60, "⑥ $30 – $60"),
)
TOP_PRICE_LABEL = "⑦ > $60"

# Marker the store appends to the names of delisted games.
REMOVED_MARKER = "(Removed from steam store)"

# Release-date text format of the store's documents.
RELEASE_DATE_FORMAT = "MMM d, yyyy"
