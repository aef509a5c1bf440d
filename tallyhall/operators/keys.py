"""Dense surrogate keys without funnelling a table through one task.

``row_number()`` over a window with no partition numbers rows 1..N but moves
every row into a single task. :func:`dense_key` gives the same numbering at
scale:

1. range-partition the rows on the ordering (Spark samples the sort keys and
   splits even a dominant leading value on the later columns), with a unique
   row id as a final tie-break so that a large group of identical rows is split
   as well;
2. sort each partition and record its partition id and each row's position in
   it;
3. cut the lineage with a reliable checkpoint, so that the counting pass and
   the numbering pass see the same partition of every row even if executors
   are lost and tasks rerun;
4. count rows per partition (one small row per partition, so the driver
   receives at most one number per partition), turn the counts into starting
   offsets, and add them to the positions with a literal lookup: the keyed
   table is a narrow projection over the checkpoint, with no join.

Rows that tie on every ordering column are interchangeable copies, so their
relative numbering does not change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.session import checkpoint_dir

_TIE, _PART, _POS, _SIZE = "__key_tie", "__key_part", "__key_pos", "__key_size"
_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def dense_key(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``, numbering rows 1..N in ascending ``order_by`` (NULLs
    first), as the first column. Keys are dense and unique under any
    partitioning of the input. ``partitions`` fixes the number of ranges;
    by default it follows the session's shuffle settings.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ordering = [F.col(c).asc_nulls_first() for c in order_by] + [F.col(_TIE).asc()]
    tied = df.withColumn(_TIE, F.monotonically_increasing_id())
    # Without an explicit count, adaptive execution may merge adjacent ranges
    # from their actual sizes; merged ranges stay in order.
    ranged = tied.repartitionByRange(partitions, *ordering) if partitions else tied.repartitionByRange(*ordering)
    staged = (
        ranged
        .sortWithinPartitions(*ordering)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _POS,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), _POS_BITS),
        )
        .drop(_TIE)
        .checkpoint(eager=True)
    )
    sizes = dict(staged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE)).collect())
    offsets, total = [], 0
    for part in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PART) + 1)
    key = (offset + F.col(_POS) + F.lit(1)).cast("long").alias(name)
    return staged.select(key, *[F.col(c) for c in df.columns])


def global_row_number(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Plain numbering with a single-partition window, for small inputs and
    tests only: it sends every row to one task."""
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.select(F.row_number().over(w).cast("long").alias(name), *df.columns)
