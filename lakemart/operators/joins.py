"""Skew-aware joins to lookup and dimension tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakemart.errors import ParameterError
from lakemart.functions.columns import quoted
from lakemart.operators.skew import (
    HotKeys,
    find_hot_keys_multi,
    find_hot_keys,
    fits_broadcast,
)

_SALT_COL = "_salt"
_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys``, handling skewed join keys in ``df``.

    Spark broadcasts a lookup within the broadcast threshold, so ``df`` is not shuffled. For larger
    lookups, hot keys are salted and only their lookup rows are replicated. Pass ``profile`` to
    detect hot keys from a DataFrame that has the same keys but is cheaper to scan.

    Null keys never match. The columns of ``df`` come first and keep their order.
    """
    hot_keys = None
    if not fits_broadcast(lookup):
        hot_keys = find_hot_keys(df if profile is None else profile, keys)
    return salted_join(df, lookup, keys, hot_keys, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "left",
) -> DataFrame:
    """Join like :func:`lookup_join`, using precomputed hot keys for ``df``."""
    if how not in _JOIN_TYPES:
        raise ParameterError(f"a lookup join is one of {_JOIN_TYPES}, not {how!r}")
    if hot_keys is None:
        joined = df.join(lookup, list(keys), how)
    else:
        replicated = lookup.withColumn(_SALT_COL, hot_keys.every_salt())
        joined = df.withColumn(_SALT_COL, hot_keys.salt()).join(
            replicated, [*keys, _SALT_COL], how
        )
    lookup_cols = [
        name for name in joined.columns if name not in {*df.columns, _SALT_COL}
    ]
    return joined.select(*map(quoted, [*df.columns, *lookup_cols]))


def join_dimension(
    fact: DataFrame, dimension: DataFrame, key: str, profile: DataFrame | None = None
) -> DataFrame:
    """Left join a dimension. Fact rows with a null or unmatched key get null attributes."""
    return lookup_join(fact, dimension, [key], profile=profile)


def join_star(
    fact: DataFrame,
    dimensions: Sequence[tuple[DataFrame, str]],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Left join several dimensions, each given with its join key.

    Hot keys for all dimensions above the broadcast threshold are detected in one pass.
    """
    large_dim_keys = [
        key for dimension, key in dimensions if not fits_broadcast(dimension)
    ]
    hot_keys = find_hot_keys_multi(
        fact if profile is None else profile, [[key] for key in large_dim_keys]
    )
    hot_keys_by_col = dict(zip(large_dim_keys, hot_keys, strict=True))
    for dimension, key in dimensions:
        fact = salted_join(fact, dimension, [key], hot_keys_by_col.get(key))
    return fact
