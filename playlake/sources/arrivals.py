"""Streaming file sources with size-limited micro-batches."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from playlake.storage.folder import Folder

BATCH_BYTES_PER_CORE = 256 * 2**20


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes a backlog in micro-batches sized to the cluster."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def read_parquet_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream a Parquet table's existing rows, followed by any rows appended later."""
    schema = spark.read.parquet(path).schema
    if Folder(spark, path).is_file():
        # A file stream requires a directory or glob, so wrap the single file name in a glob.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    return create_file_stream_reader(spark).schema(schema).parquet(path)
