"""Batch checks between raw and silver: schema validation, cleaning and the quality gate."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import StructType

from lakemart.functions.columns import unique_column_name
from lakemart.operators.conform import validate_schema
from lakemart.operators.dedup import distinct_rows
from lakemart.parameters import Batch
from lakemart.plans.quality_gate import run_quality_gate
from lakemart.sources.lake import Lake

# Quarantine names for rows that fail schema validation and for rows removed by cleaning.
BAD_VALUE = "bad_value"
CLEANED = "cleaned"


@dataclass(frozen=True)
class BatchValidator:
    """The checks applied to a table's batches, in execution order.

    Attributes:
        schema: The expected columns and types. Rows with an invalid value are quarantined,
            and a batch with a missing column is rejected.
        drop: Maps each rejection reason to a SQL condition. Matching rows are quarantined.
        distinct: Deduplicate identical rows and quarantine the extra copies.
        gate: Write a quality report for the remaining rows, and reject the batch if it fails.
    """

    schema: StructType | str | None = None
    drop: Mapping[str, str] = field(default_factory=dict)
    distinct: bool = False
    gate: bool = False

    def apply(self, lake: Lake, df: DataFrame, batch: Batch) -> DataFrame:
        """Return the rows that are valid for silver, and quarantine the rest with a reason."""
        if self.schema is not None:
            validation = validate_schema(df, self.schema)
            lake.quarantine(BAD_VALUE).land(validation.rejected, batch)
            df = validation.typed
        if self.drop or self.distinct:
            df, rejected_df = self._clean(df)
            lake.quarantine(CLEANED).land(rejected_df, batch)
        if self.gate:
            run_quality_gate(lake, df, batch.table_name, batch.load_date)
        return df

    def _clean(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the valid rows, and the rejected rows with a ``reason`` and ``copies`` count."""
        copies_col = unique_column_name(df, "copies")
        reason_col = unique_column_name(df, "reason")
        counted_df = df.withColumn(copies_col, lit(1))
        if self.distinct:
            counted_df = distinct_rows(df, copies_col)
        reason_exprs = (
            when(expr(condition), reason) for reason, condition in self.drop.items()
        )
        drop_reason = coalesce(*reason_exprs, lit(None).cast("string"))
        rejected_df = counted_df.withColumns(
            {
                copies_col: col(copies_col) - drop_reason.isNull().cast("bigint"),
                reason_col: coalesce(drop_reason, lit("duplicate")),
            }
        )
        return counted_df.filter(drop_reason.isNull()).drop(
            copies_col
        ), rejected_df.filter(col(copies_col) > 0)
