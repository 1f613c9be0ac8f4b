"""Library tuning settings. Set them like any other Spark config; they never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting in the Spark session config."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for the session, or the default."""
        return int(spark.conf.get(self.name, str(self.default)))


# Keys below this row count are never split, however skewed: a single task handles them easily.
HOT_KEY_ROWS = Setting("spark.lakemart.hotKeyRows", 50_000)

# Target rows per partition of a keyed table. A partition is the smallest unit an upsert rewrites.
ROWS_PER_BLOCK = Setting("spark.lakemart.rowsPerBlock", 4_000_000)
