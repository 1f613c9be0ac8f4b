"""Parquet read and write helpers, and partitioning schemes."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, expr, lit
from pyspark.sql.types import DateType, IntegralType, StructType

from lakemart.errors import ParameterError
from lakemart.functions.columns import quoted
from lakemart.parameters import validate_identifier
from lakemart.sources.frames import has_broadcastable_inputs

# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_CODEC_SETTING = "spark.sql.parquet.compression.codec"


def scan_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or directory. An explicit schema avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def get_compression_codec(spark: SparkSession) -> str:
    """Return the codec for persistent data: the session's setting, or Zstandard if unset."""
    return spark.conf.get(_CODEC_SETTING, "zstd")


def write_parquet(df: DataFrame, path: str, codec: str | None = None) -> int:
    """Overwrite ``path`` with ``df`` and return the row count observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    observed_df.write.mode("overwrite").parquet(path, compression=codec)
    return observation.get["rows"]


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    label: Column,
    keep_others: bool = True,
) -> tuple[int, set[str]]:
    """Write ``df`` partitioned by ``partition_cols``; return the row count and distinct labels.

    ``keep_others`` enables dynamic partition overwrite, which replaces only the leaf partitions
    that receive rows. In this mode Spark stages the new files and commits them after all tasks
    succeed, so a failed job leaves existing data unchanged.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, count("*").alias("rows"), collect_set(label).alias("labels")
    )
    mode = "dynamic" if keep_others else "static"
    writer = observed_df.write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer.partitionBy(*partition_cols).parquet(
        path, compression=get_compression_codec(df.sparkSession)
    )
    metrics = observation.get
    return metrics["rows"], set(metrics["labels"])


@dataclass(frozen=True)
class Partitioning:
    """Partitions rows into ``<name>=<value>`` directories by an integer or date SQL expression.

    A partition is identified by its label: its value as it appears in the directory name.
    ``own_columns`` are table columns that are constant within a partition. They are also written
    as partition columns, so any reader that filters on them gets partition pruning.
    ``coarse`` means there are few enough partitions for every task to write a file to each.
    """

    name: str
    expression: str
    own_columns: Sequence[str] = ()
    coarse: bool = False

    def __post_init__(self) -> None:
        validate_identifier(self.name)

    @staticmethod
    def label(value: Column) -> Column:
        """Convert a partition value to its label."""
        return coalesce(value.cast("string"), lit(NULL_PARTITION))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partition labels of ``df``, collecting one value per partition."""
        values_df = df.select(expr(self.expression).alias(self.name)).distinct()
        return {
            label for (label,) in values_df.select(self.label(col(self.name))).collect()
        }

    def holds(self, partitions: Collection[str]) -> Column:
        """Return a predicate on the source columns that matches rows in ``partitions``."""
        return _is_in_partitions(expr(self.expression), partitions)

    def is_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate on the partition column that lets Spark prune other partitions."""
        return _is_in_partitions(col(self.name), partitions)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance by it to produce well-sized files.

        Unlike ``repartition``, rebalancing splits skewed partitions across tasks. Large tables
        with coarse partitioning already produce large enough files, so they skip the shuffle.
        """
        partitioned_df = df.withColumn(self.name, expr(self.expression))
        if not isinstance(
            partitioned_df.schema[self.name].dataType, (IntegralType, DateType)
        ):
            raise ParameterError(f"{self.expression} is neither an integer nor a date")
        if self.coarse and not has_broadcastable_inputs(df):
            return partitioned_df
        return partitioned_df.hint("rebalance", self.name)


def _is_in_partitions(value: Column, partitions: Collection[str]) -> Column:
    is_match = value.isNotNull() & value.isin(
        sorted(set(partitions) - {NULL_PARTITION})
    )
    return is_match | value.isNull() if NULL_PARTITION in partitions else is_match


def partition_by_day(name: str, time_column: str) -> Partitioning:
    """Return a scheme with one partition per calendar day."""
    return Partitioning(name, f"cast({quoted(time_column)} as date)")


def partition_by_month(name: str, date_column: str) -> Partitioning:
    """Return a scheme with one partition per calendar month."""
    return Partitioning(name, f"trunc({quoted(date_column)}, 'month')")
