"""The covered states, area labels such as ``Wake County, North Carolina``, and income bands."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The states that the analysis covers by default, with their postal codes.
STATE_CODES = {
    "Arizona": "AZ",
    "Illinois": "IL",
    "Nevada": "NV",
    "North Carolina": "NC",
    "Ohio": "OH",
    "Pennsylvania": "PA",
    "Wisconsin": "WI",
}

INCOME_BAND_WIDTH = 10_000


class Market(NamedTuple):
    """The covered ``states`` (name to postal code) and the ``category`` substring to filter on."""

    states: Mapping[str, str] = STATE_CODES
    category: str = "Restaurant"


DEFAULT_MARKET = Market()


def state_code(label: Column | str, market: Market = DEFAULT_MARKET) -> Column:
    """Map the state after a label's first comma to its lowercase code, or null if not covered."""
    state_name = F.lower(F.trim(F.get(F.split(label, ","), 1)))
    codes = F.create_map(
        *(F.lit(text.lower()) for pair in market.states.items() for text in pair)
    )
    return F.try_element_at(codes, state_name)


def county_first_word(label: Column | str) -> Column:
    """Return the lowercased area label up to its first space or comma."""
    return F.lower(F.regexp_extract(label, r"\A[^ ,]*", 0))


def county_full_name(label: Column | str) -> Column:
    """Return the lowercased area label up to its first comma, without the ``county`` suffix."""
    return F.regexp_replace(
        F.lower(F.trim(F.substring_index(label, ",", 1))), r" county\z", ""
    )


def income_band(income: Column) -> Column:
    """Return the lower bound of the band containing ``income``."""
    return (F.floor(income / INCOME_BAND_WIDTH) * INCOME_BAND_WIDTH).cast("int")
