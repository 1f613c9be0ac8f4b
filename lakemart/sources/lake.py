"""Directory layout of the data lake's layers."""

from pyspark.sql import SparkSession

from lakemart.errors import ParameterError
from lakemart.parameters import validate_identifier
from lakemart.sources.raw import RawZone
from lakemart.sources.run_log import RunLog
from lakemart.sources.table import Table


class Lake:
    """The raw zone, quarantine, run log and stored tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        if not root.strip("/"):
            raise ParameterError("a lake needs a folder of its own")
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = RawZone(spark, f"{self.root}/raw")
        self.run_log = RunLog(spark, f"{self.root}/run_log")

    def quarantine(self, reason: str) -> RawZone:
        """Return the quarantine zone for ``reason``, which uses the raw zone's dated layout."""
        return RawZone(
            self.spark, f"{self.root}/quarantine/{validate_identifier(reason)}"
        )

    def table(self, layer: str, name: str) -> Table:
        """Return the stored table ``name`` in ``layer``."""
        return Table(
            self.spark,
            f"{self.root}/{validate_identifier(layer)}/{validate_identifier(name)}",
        )

    def silver(self, name: str) -> Table:
        """Return a silver table: the current state of a source table, with audit columns."""
        return self.table("silver", name)

    def gold(self, name: str) -> Table:
        """Return the reporting table ``<name>_gold``."""
        return self.table("gold", f"{name}_gold")

    def warehouse(self, name: str) -> Table:
        """Return a fact table or mart from the warehouse layer."""
        return self.table("warehouse", name)
