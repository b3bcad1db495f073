"""The export layout and the fixed lists the jobs use.

Positions count from 0 after splitting a line on every comma.  Four blocks of
24 fields hold wheat, maize, barley and sunflower oil; position 96 is the area
name, 97 the year and 98 onwards a free note.
"""

from __future__ import annotations

# Commodity blocks in file order.
COMMODITIES = ("wheat", "maize", "barley", "sunflower_oil")

# Field positions the jobs read: area name, year, and per commodity its
# imports and stocks.
COUNTRY_POS = 96
YEAR_POS = 97
# Positional jobs read nothing after the year, so they split no further.
POSITIONAL_FIELDS = YEAR_POS + 1
IMPORT_POS = {"wheat": 2, "maize": 26, "barley": 50, "sunflower_oil": 74}
STOCK_POS = {"wheat": 3, "maize": 27, "barley": 51, "sunflower_oil": 75}

# Number of positions in a commodity block and the elements of one block.
BLOCK_WIDTH = 24
BLOCK_ELEMENTS = (
    "production", "exports", "imports", "stocks", "domestic_use", "feed_use",
    "food_use", "seed_use", "losses", "opening_stocks", "area_harvested",
    "yield", "producer_price", "unit", "flag",
    "other_1", "other_2", "other_3", "other_4",
    "other_5", "other_6", "other_7", "other_8", "block_note",
)

# Roll-up rows the import totals leave out, matched exactly as written
# (no trimming, case-sensitive).  North America is deliberately not listed.
ROLLUP_NAMES = ("World", "Asia", "Africa", "Europe", "Oceania", "South America")

# Countries the stock-change job follows, matched after trimming.
FOCUS_COUNTRIES = ("China", "United States", "India", "Russia", "Ukraine")

# Name of the world roll-up row in the panel.
WORLD_NAME = "World"

# Fixed-width import report: key left-aligned in 35 characters, then each
# number right-aligned in 9, separated by tabs.
REPORT_KEY_WIDTH = 35
REPORT_NUMBER_WIDTH = 9

# The eight measures of the typed table, in column order.
MEASURES = tuple(
    f"{c}_{e}" for c in COMMODITIES for e in ("imports", "stocks")
)


def measure_positions() -> dict[str, int]:
    """Column name to field position for the eight typed measures."""
    out = {}
    for c in COMMODITIES:
        out[f"{c}_imports"] = IMPORT_POS[c]
        out[f"{c}_stocks"] = STOCK_POS[c]
    return out


def layout_rows() -> list[tuple[int, str, str | None, str | None]]:
    """(position, name, commodity, element) for every position, built from the block rule.

    Positions 0 to 95 are the four commodity blocks; 96 is the area, 97 the
    year and 98 the note.
    """
    rows: list[tuple[int, str, str | None, str | None]] = []
    for b, commodity in enumerate(COMMODITIES):
        for e, element in enumerate(BLOCK_ELEMENTS):
            rows.append((b * BLOCK_WIDTH + e, f"{commodity}_{element}", commodity, element))
    rows += [(COUNTRY_POS, "country", None, None), (YEAR_POS, "year", None, None), (YEAR_POS + 1, "note", None, None)]
    return rows
