"""Streaming reads of parquet tables that may be a single file or a folder of files."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession


BATCH_BYTES = 1 << 30
"""Size of the files that one micro-batch takes in, so that the number of batches follows the size of the input."""


def read_parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the parquet table at ``path``.

    A micro-batch takes in files up to ``BATCH_BYTES``, or a number of files if one is given.

    The file source watches folders; a table stored as one local file is watched through its folder
    with a file-name filter, so other files in that folder are not read.
    """
    schema = spark.read.parquet(path).schema
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(schema).option(*limit)
    if "://" not in path and os.path.isfile(path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
