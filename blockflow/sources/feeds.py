"""Record formats of the feeds that the jobs load."""

from functools import partial

from blockflow.functions.json_values import json_integer, json_minute, json_text
from blockflow.operators.records import Field, RecordFormat
from blockflow.schemas import PRODUCT_ATTRIBUTES

# Maximum length of an intensity index label in the fact table.
MAX_INDEX_LENGTH = 50

_parse_measure = partial(json_integer, sql_type="smallint")

# Maps a block's JSON fields to fact table columns.
STATS_FEED = RecordFormat(
    path="$.data",
    fields=(
        Field("from", "from_date", json_minute, required=True),
        Field("to", "to_date", json_minute, required=True),
        Field("intensity.max", "intensity_max", _parse_measure),
        Field("intensity.average", "intensity_average", _parse_measure),
        Field("intensity.min", "intensity_min", _parse_measure),
        Field(
            "intensity.index",
            "intensity_index",
            partial(json_text, max_length=MAX_INDEX_LENGTH),
        ),
    ),
)

PRODUCT_FEED = RecordFormat(
    path="$",
    fields=(
        Field("id", "id", partial(json_integer, sql_type="bigint"), required=True),
        *(Field(name, name, json_text) for name in PRODUCT_ATTRIBUTES),
    ),
)
