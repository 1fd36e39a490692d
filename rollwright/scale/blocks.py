"""Range partitioning into ordered blocks of roughly equal size, regardless of key or time skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc


def with_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``_block``, a range partition ID that is non-decreasing in ``order_by`` order within each key.

    Each ``order_by`` entry is ``name`` or ``name DESC``. A hot key spans many blocks, while a rare key usually fits
    in one. Range boundaries are sampled and may differ between evaluations, so use the result only once or
    materialize it first.
    """
    sort_columns = [
        desc(name.removesuffix(" DESC")) if name.endswith(" DESC") else name
        for name in order_by
    ]
    return df.repartitionByRange(*keys, *sort_columns).selectExpr(
        "*", "spark_partition_id() AS _block"
    )
