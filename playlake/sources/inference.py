"""Infer a JSON dataset's schema to detect schema drift, such as new fields and changed types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.text import is_blank
from playlake.sources.records import with_parsed_record

CORRUPT_FIELD = "_corrupt_record"

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# Maps a value's first character to its type. Assumes every string has been prefixed with "s".
_TYPES_BY_FIRST_CHAR = {
    "s": "string",
    "[": "array",
    "{": "struct",
    "t": "boolean",
    "f": "boolean",
}


def _infer_value_type(value: Column) -> Column:
    """Infer the data type of a JSON value from its text, returning null for a JSON null."""
    type_map = F.create_map(
        *(F.lit(part) for entry in _TYPES_BY_FIRST_CHAR.items() for part in entry)
    )
    integer_value = F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast("bigint"))
    numeric_type = F.when(integer_value.isNotNull(), "bigint").when(
        value.isNotNull(), "double"
    )
    return F.coalesce(F.try_element_at(type_map, F.left(value, F.lit(1))), numeric_type)


def infer_fields(lines: DataFrame) -> DataFrame:
    """Return one row per top-level `field_name` with a `data_type` that fits all its values.

    Every record is scanned without a predefined schema. Mixed integers and doubles widen to double;
    other mixed types and all-null fields fall back to string. Malformed records are reported as the
    field `_corrupt_record`.
    """
    prefixed_text = F.regexp_replace("text", _JSON_STRING, '"s$1"').alias("text")
    records = with_parsed_record(lines.filter(~is_blank("text")).select(prefixed_text))
    field_name = F.substr("key", F.lit(2))
    values = records.select(
        F.col("record").isNull().alias("broken"), F.explode_outer("record")
    )
    field_types = (
        values.select(
            F.when(F.col("broken"), CORRUPT_FIELD)
            .otherwise(field_name)
            .alias("field_name"),
            _infer_value_type(F.col("value")).alias("kind"),
        )
        .filter(F.col("field_name").isNotNull())
        .distinct()
    )
    distinct_types = F.sort_array(F.collect_set("kind"))
    return field_types.groupBy("field_name").agg(
        F.when(F.array_size(distinct_types) == 1, F.get(distinct_types, 0))
        .when(distinct_types == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
        .alias("data_type")
    )
