"""Helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.session import scratch_path


#: Limits of the batches that go to Python workers: Spark's own, and ours.
_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": ("10000", "1000"),
    "spark.sql.execution.arrow.maxBytesPerBatch": ("67108864b", "8m"),
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``.

    Batches that go to Python workers are cut to about an eighth of Spark's
    defaults, unless the session has other values: rows here hold whole
    documents, and memory goes with the size of a batch.
    """
    for setting, (default, smaller) in _BATCHES.items():
        if spark.conf.get(setting) == default:
            spark.conf.set(setting, smaller)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame, purpose: str, rows_per_file: int = 0) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and reads it back.

    This cuts the lineage: later steps read the files, whichever executors are
    lost, and a step used several times runs once. Spark decodes thousands of
    rows of a file together: ``rows_per_file`` bounds them where rows are large.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def per_text(batches: Iterator[pa.Array], convert: Callable[[Any], Any], kind: pa.DataType) -> Iterator[pa.Array]:
    """Converts every value of the batches of an Arrow function, a few hundred at a time.

    A batch can hold ten thousand long texts; only one slice's results are in
    memory at once.
    """
    for batch in batches:
        for i in range(0, len(batch), 256):
            yield pa.array([convert(x.as_py()) for x in batch.slice(i, 256)], kind)


def pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32 as compressed bytes, all lowest bytes first: the high bytes of small numbers then take no room."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    """The numbers that :func:`pack` made into bytes."""
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but spaces, tabs and line ends. NULL counts 0."""

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # bytes.split() separates at exactly the six ASCII white-space bytes.
        return per_text(texts, lambda t: len((t or b"").split()), pa.int64())

    return count(text.cast("binary"))
