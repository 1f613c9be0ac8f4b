"""Save and load a fitted model's arrays on any file system that Spark supports."""

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from lakemart.sources.parquet import scan_parquet


def write_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Write the arrays to a new Parquet directory as a single row in NumPy's ``.npz`` format."""
    archive = io.BytesIO()
    np.savez(archive, **arrays)
    df = spark.createDataFrame(pa.table({"arrays": [archive.getvalue()]}))
    df.coalesce(1).write.parquet(path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays saved by :func:`write_arrays`, with unpickling disabled."""
    (archive,) = scan_parquet(spark, path, "arrays binary").first()
    with np.load(io.BytesIO(archive), allow_pickle=False) as arrays:
        return dict(arrays)
