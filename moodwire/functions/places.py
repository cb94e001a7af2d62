"""Parse the city and state from the place metadata of a feed status."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIMMED_PART = r"[^,]*[^,\s]"
_EMPTY_PARTS = r"\s*+,[\s,]*+\z"
# Matches two comma-separated parts, ignoring whitespace around commas and trailing empty parts.
CITY_STATE_PATTERN = (
    rf"\A({_TRIMMED_PART}|)\s*+,\s*+([^,]++\z|{_TRIMMED_PART}(?={_EMPTY_PARTS}))"
)


def parse_city_and_state(
    place_type: Column, name: Column, full_name: Column
) -> dict[str, Column]:
    """Return the ``city`` and ``state_code`` columns for a place.

    Both are populated only for a city whose full name is ``<name>, <state>``; otherwise both are
    empty strings. The state is not validated, so "Paris, France" yields the state "France".
    """
    city = F.regexp_extract(full_name, CITY_STATE_PATTERN, 1)
    state = F.regexp_extract(full_name, CITY_STATE_PATTERN, 2)
    is_city_match = (place_type == "city") & (city == name)
    return {
        "city": F.when(is_city_match, name).otherwise(""),
        "state_code": F.when(is_city_match, state).otherwise(""),
    }
