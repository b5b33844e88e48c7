"""One row per payment id, chosen by source order.

Both reductions are aggregations (`max_by` / `min_by` on the source position).
Nearly all ids are distinct, so combining rows before the shuffle would sort
every input split in memory and save next to nothing. Rows are therefore dealt
out by id first and sorted in the much smaller shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.sources.raw import SOURCE_ORDER


def _pick(txns: DataFrame, key: str, latest: bool, tasks: int | None = None) -> DataFrame:
    cols = [c for c in txns.columns if c != SOURCE_ORDER]
    pick = F.max_by if latest else F.min_by
    dealt = txns.repartition(tasks, key) if tasks else txns.repartition(key)
    chosen = dealt.groupBy(key).agg(pick(F.struct(*cols), F.col(SOURCE_ORDER)).alias("_row"))
    # The key itself, so that a join on it needn't move the rows again.
    return chosen.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in cols])


def dedupe_latest(txns: DataFrame, key: str = "id", tasks: int | None = None) -> DataFrame:
    """Keep, per key, the row that comes last in source order (the latest correction).

    The work is shared by `tasks`, or by as many as the session's shuffles have.
    """
    return _pick(txns, key, latest=True, tasks=tasks)


def first_seen(txns: DataFrame, key: str = "id") -> DataFrame:
    """Keep, per key, the row that comes first in source order."""
    return _pick(txns, key, latest=False)
