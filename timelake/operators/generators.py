"""Row generators over lists, and the size of an expansion computed without it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_keep(df: DataFrame, array: Column | str, name: str, pos: str | None = None) -> DataFrame:
    """One row per element of ``array``; a NULL or empty array keeps one NULL row.

    With ``pos`` the element's 0-based position is added (NULL for the kept row).
    """
    array = F.col(array) if isinstance(array, str) else array
    if pos is None:
        return df.select("*", F.explode_outer(array).alias(name))
    return df.select("*", F.posexplode_outer(array).alias(pos, name))


def cross_explode(df: DataFrame, arrays: Mapping[str, Column]) -> DataFrame:
    """Explode several arrays independently: their per-row Cartesian product.

    Each NULL or empty array acts as a single NULL value, so a row yields the
    product of ``max(size, 1)`` over the arrays.  The output grows as a product;
    use ``expansion_rows`` to size it before running it.
    """
    for name, array in arrays.items():
        df = df.withColumn(name, F.explode_outer(array))
    return df


def expansion_rows(*arrays: Column) -> Column:
    """Rows an independent explode of ``arrays`` would give, as ``bigint``.

    The product of ``max(size, 1)`` over the arrays; a NULL array counts as one.
    """
    result = F.lit(1).cast("bigint")
    for array in arrays:
        result = result * F.greatest(F.coalesce(F.size(array), F.lit(0)), F.lit(1)).cast("bigint")
    return result
