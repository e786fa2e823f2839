"""Named queries that read the raw JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.text import matches_glob
from playlake.operators.stack import union_with_label
from playlake.sources.inference import infer_fields
from playlake.sources.inputs import Inputs
from playlake.sources.records import read_logs, read_songs
from playlake.sources.schemas import (
    FLAT_LOG_PATTERN,
    LOG_COLUMNS,
    NESTED_LOG_PATTERN,
    SONG_COLUMNS,
    SONG_PATTERN,
)


def read_song_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw song files into typed rows.

    A malformed file produces a row of nulls so that it does not fail the load.
    """
    return read_songs(Inputs(spark, data_dir).song_delivery(), SONG_PATTERN).select(
        *SONG_COLUMNS
    )


def read_log_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log lines into typed rows tagged with their source directory layout.

    Producers write to both year/month directories and a single flat directory.
    """
    events = read_logs(
        Inputs(spark, data_dir).log_delivery(), NESTED_LOG_PATTERN, FLAT_LOG_PATTERN
    )
    layout = F.when(matches_glob("path", FLAT_LOG_PATTERN), "flat").otherwise("nested")
    return events.select(layout.alias("layout"), *LOG_COLUMNS)


def infer_json_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field names and types of the raw song and log datasets.

    Shows when a producer adds a field or changes a type, which declared schemas would hide.
    """
    inputs = Inputs(spark, data_dir)
    song_fields = infer_fields(inputs.song_delivery().read(SONG_PATTERN))
    log_fields = infer_fields(inputs.log_delivery().read(NESTED_LOG_PATTERN))
    return union_with_label("dataset", {"songs": song_fields, "logs": log_fields})
