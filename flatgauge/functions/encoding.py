"""Numeric encoding of categorical listing labels. Null or unknown labels map to null."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    find_in_set,
    lit,
    regexp_extract,
    try_element_at,
    when,
    width_bucket,
)

from flatgauge.functions.text import matches_fully, strip_white_space

YES, NO = "Evet", "Hayır"

# Floor numbers are bucketed into seven bands. The first six are equal-width buckets of the floors below 30:
# 1-5, 6-10, 11-15, 16-20, 21-25 and 26-29.
FLOOR_BANDS = 7
TOP_BAND_START = 30
_FLOORS_BELOW_TOP_BAND = ",".join(map(str, range(1, TOP_BAND_START)))

_ROOM_LAYOUT_PATTERN = r"([0-9]{1,2}(?:\.5)?)\+([0-9]{1,2})"


def map_label(label: Column, values: Mapping[str, Any], value_type: str) -> Column:
    """Look up a label in a small mapping, embedded in the query plan as a map literal to avoid a join."""
    lookup_map = create_map(*(lit(item) for entry in values.items() for item in entry))
    return try_element_at(lookup_map.cast(f"map<string,{value_type}>"), label)


def parse_yes_no(label: Column) -> Column:
    return when(label == YES, True).when(label == NO, False)


def encode_floor(
    label: Column, named_floors: Mapping[str, int], first_band_code: int
) -> Column:
    """Return the ordinal code of a named floor, falling back to the band code of an integer floor number."""
    # Fast path: plain floor numbers skip trimming and regex matching, which dominate the cost of encoding.
    plain_number = find_in_set(label, lit(_FLOORS_BELOW_TOP_BAND))
    label = when(plain_number > 0, label).otherwise(strip_white_space(label))
    # Cast to double so that long digit strings do not overflow.
    parsed_number = regexp_extract(label, r"\A\+?0*+([1-9][0-9]*+)\z", 1).try_cast(
        "double"
    )
    floor_number = when(plain_number > 0, plain_number).otherwise(parsed_number)
    band_number = width_bucket(
        floor_number, lit(1), lit(TOP_BAND_START), FLOOR_BANDS - 1
    ).cast("int")
    return coalesce(
        map_label(label, named_floors, "int"), band_number + (first_band_code - 1)
    )


def room_counts(label: Column) -> dict[str, Column]:
    """Parse bedroom, living room and total room counts from ``X+Y`` or ``Stüdyo (X+Y)``."""
    pattern = _ROOM_LAYOUT_PATTERN
    valid_label = when(matches_fully(label, rf"{pattern}|Stüdyo \({pattern}\)"), label)
    bedrooms = regexp_extract(valid_label, pattern, 1).try_cast("double")
    living_rooms = regexp_extract(valid_label, pattern, 2).try_cast("int")
    return {
        "oda_sayisi": bedrooms,
        "salon_sayisi": living_rooms,
        "toplam_oda": bedrooms + living_rooms,
    }
