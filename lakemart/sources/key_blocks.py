"""Key-range partitioning, so that an upsert rewrites only part of a table.

A large table is partitioned into blocks of consecutive ids. A row never moves between blocks, so an
upsert reads and rewrites only the blocks containing its keys. With sequential ids, recent rows,
which change most often, fall into a few blocks. Small tables and tables without an integer key stay
unpartitioned. Commits are atomic either way, so the layout affects only their cost.
"""

import math
from collections.abc import Collection
from itertools import pairwise
from statistics import median_low

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx
from pyspark.sql.types import IntegralType

from lakemart.functions.columns import quoted
from lakemart.settings import ROWS_PER_BLOCK
from lakemart.sources.frames import estimate_size_bytes
from lakemart.sources.parquet import Partitioning
from lakemart.sources.table import Table

_MIN_BLOCKS = 4
_NUM_QUANTILES = 20

# A table starts with at most half this many. Ids beyond the last block wrap around to the first.
_MAX_BLOCKS = 8192

# A task writing to more blocks than this would produce very small files.
_MAX_COARSE_BLOCKS = 64


def plan_key_blocks(
    df: DataFrame, key: str, coarse: bool = False
) -> Partitioning | None:
    """Size key blocks from the row count and id density of ``df``, or return None if not needed.

    With ``coarse``, the write skips the shuffle if there are few blocks. This suits tables whose
    upserts leave most rows in place.
    """
    rows_per_block = ROWS_PER_BLOCK.of(df.sparkSession)
    min_rows = _MIN_BLOCKS * rows_per_block
    integer_cols = {
        field.name.lower()
        for field in df.schema
        if isinstance(field.dataType, IntegralType)
    }
    if key.lower() not in integer_cols or estimate_size_bytes(df) < min_rows:
        return None
    row_count = df.count()
    id_range = _estimate_id_range(df, key) if row_count >= min_rows else None
    if id_range is None:
        return None
    num_blocks = min(row_count // rows_per_block, _MAX_BLOCKS // 2)
    block_width = math.ceil(id_range / num_blocks)
    block_expr = f"pmod({quoted(key)} div {block_width}, {_MAX_BLOCKS})"
    return Partitioning(
        "key_block", block_expr, coarse=coarse and num_blocks <= _MAX_COARSE_BLOCKS
    )


def _estimate_id_range(df: DataFrame, key: str) -> int | None:
    """Estimate the range the ids would span if distributed uniformly at their typical density.

    Uses the median gap between quantiles, which is robust to outliers and hot keys.
    """
    fractions = [step / _NUM_QUANTILES for step in range(_NUM_QUANTILES + 1)]
    (quantiles,) = df.agg(
        percentile_approx(quoted(key), fractions, 10 * _NUM_QUANTILES)
    ).first()
    gaps = [high - low for low, high in pairwise(quantiles or ()) if high > low]
    return median_low(gaps) * _NUM_QUANTILES if gaps else None


def overwrite_keyed_table(
    table: Table, df: DataFrame, key: str, coarse: bool = False
) -> int:
    """Overwrite the table, partitioned into key blocks if it is large, and return the row count."""
    return table.replace(df, plan_key_blocks(df, key, coarse))


def rewrite_blocks(
    table: Table,
    df: DataFrame,
    blocks: Collection[str] | None,
    key: str,
    coarse: bool = False,
) -> None:
    """Overwrite ``blocks`` with ``df``. An unpartitioned table is partitioned once large enough."""
    if blocks is None:
        table.replace(df, plan_key_blocks(table.read(), key, coarse))
    else:
        table.replace_partitions(df, blocks)
