"""Parse raw JSON text into typed song and log records."""

import secrets
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.text import is_blank
from playlake.sources.delivery import Delivery
from playlake.sources.schemas import (
    LOG_COLUMNS,
    LOG_FIELDS,
    NESTED_LOG_PATTERN,
    SONG_FIELDS,
    SONG_PATTERN,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized per run to avoid collisions with the input data.
_SENTINEL_FIELD = f"_end_{secrets.token_hex(8)}"


def with_parsed_record(
    lines: DataFrame, fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a `record` column, which is null unless `text` is exactly one complete JSON object.

    The column is a typed struct if `fields` is given, otherwise a map of all fields as strings.

    `from_json` ignores content after the first object and makes `{}` look like a malformed line, so
    the text is parsed as the first element of an array whose second element must be a sentinel. The
    result goes through `explode` so that filter pushdown cannot make Spark parse a line twice.
    """
    if fields:
        fields_ddl = ", ".join(
            f"`{name}`: {data_type}" for name, data_type in fields.items()
        )
        record_type = f"struct<{fields_ddl}, {_SENTINEL_FIELD}: boolean>"
    else:
        record_type = "map<string, string>"
    wrapped_json = F.concat(
        F.lit("["), "text", F.lit(f',{{"{_SENTINEL_FIELD}":true}}]')
    )
    items = F.from_json(wrapped_json, f"array<{record_type}>", _STRICT_JSON_OPTIONS)
    has_sentinel = F.get("record", 1)[_SENTINEL_FIELD].isNotNull()
    return lines.withColumn("record", F.explode(F.array(items))).withColumn(
        "record", F.when(has_sentinel, F.get("record", 0))
    )


def parse_records(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add a typed column per field and a `malformed` flag for text that is not a JSON object.

    A missing field or type mismatch produces a null without affecting the other fields.
    """
    record = F.col("record")
    return with_parsed_record(lines, fields).select(
        *lines.columns,
        record.isNull().alias("malformed"),
        *(record[name].alias(name.lower()) for name in fields),
    )


def read_songs(delivery: Delivery, pattern: str = SONG_PATTERN) -> DataFrame:
    """Parse non-blank song records into typed rows. A malformed file produces a row of nulls."""
    return parse_records(delivery.read(pattern).filter(~is_blank("text")), SONG_FIELDS)


def read_logs(
    delivery: Delivery, *patterns: str, columns: Collection[str] = LOG_COLUMNS
) -> DataFrame:
    """Parse non-blank log lines into typed rows. A malformed line produces a row of nulls.

    The year/month directories are read unless patterns are given. Only the fields in `columns` are
    parsed.
    """
    fields = {
        name: data_type
        for name, data_type in LOG_FIELDS.items()
        if name.lower() in columns
    }
    lines = delivery.read(*(patterns or [NESTED_LOG_PATTERN]))
    return parse_records(lines.filter(~is_blank("text")), fields)


def stream_logs(delivery: Delivery, pattern: str = NESTED_LOG_PATTERN) -> DataFrame:
    """Stream typed events from incoming log files, dropping malformed lines."""
    records = parse_records(delivery.stream(pattern), LOG_FIELDS)
    return records.filter(~F.col("malformed")).select(*LOG_COLUMNS)
