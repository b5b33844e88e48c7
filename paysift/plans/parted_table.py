"""Stored tables that are kept current part by part, and a keyed merge on top of them.

A part is a range of payment ids or a period, which new rows mostly share,
so a batch replaces a few parts and leaves the rest of the table alone.
Each part has room for two versions. A batch writes the one that isn't current,
so it can read the old rows while it writes, and a batch that stops half-way
leaves them whole. When it is applied again, it gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.sources.raw import SOURCE_ORDER


class PartedTable:
    """A Parquet table at `path` whose column `part` says which part a row belongs to.

    `schema` names the columns besides `part`, which is a whole number.
    Batches are numbered upwards; a number may only come again for the same rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, part: str):
        self.spark, self.path, self.part = spark, path, part
        self.columns = f"{schema}, is_row boolean, batch bigint"
        self.stored = f"{self.columns}, {part} bigint, slot int"
        # Makes the folder if there is none.
        spark.createDataFrame([], self.stored).write.mode("ignore").partitionBy(part, "slot").parquet(path)

    def _versions(self, parts: list | None, before: int | None) -> DataFrame:
        rows = self.spark.read.schema(self.stored).parquet(self.path)
        if parts is not None:
            rows = rows.where(F.col(self.part).isin(parts))
        return rows if before is None else rows.where(F.col("batch") < before)

    def read(self, parts: list | None = None, before: int | None = None) -> DataFrame:
        """The current rows, of the named `parts` only if given, or as they were `before` a batch."""
        rows = self._versions(parts, before)
        newest = rows.groupBy(self.part).agg(F.max("batch").alias("batch"))
        # One row per part, and a part holds many payments.
        return rows.join(F.broadcast(newest), [self.part, "batch"]).where("is_row").drop("is_row", "batch", "slot")

    def replace(self, rows: DataFrame, parts: list, batch: int, dealt: bool = False) -> None:
        """Makes `rows` the only rows of `parts`; a part without rows becomes empty.

        Rows are first brought together by part, unless they are `dealt` out that way already.
        """
        if not parts:
            return
        current = self._versions(parts, batch).groupBy(self.part).agg(F.max_by("slot", "batch").alias("slot")).collect()
        second = [r[self.part] for r in current if r["slot"] == 0]
        slot = F.when(F.col(self.part).isin(second), 1).otherwise(0) if second else F.lit(0)
        marks = self.spark.createDataFrame([(p,) for p in parts], f"{self.part} bigint")
        written = rows.withColumn("is_row", F.lit(True)).unionByName(marks.coalesce(1), allowMissingColumns=True)
        written = written.withColumns({"batch": F.lit(batch).cast("bigint"), "slot": slot})
        ((written if dealt else written.hint("rebalance", self.part))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.part, "slot").parquet(self.path))


def parts_of(rows: DataFrame, *parts: Column) -> list:
    """The distinct parts that `rows` fall into, without NULL."""
    return [r[0] for r in rows.select(F.explode(F.array_distinct(F.array(*parts)))).distinct().collect() if r[0] is not None]


class PaymentsById:
    """One row per payment id: the last, or with `first` the first, in source order of all rows merged so far.

    Rows keep their position in the source, so the order in which batches
    arrive doesn't matter.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, ids_per_part: int = 1 << 20, first: bool = False):
        order = f"{SOURCE_ORDER} struct<file: string, block: bigint, row: bigint>"
        self.table = PartedTable(spark, path, f"{schema}, {order}", "id_range")
        self.part = F.coalesce(F.floor(F.col("id") / ids_per_part), F.lit(-1))
        self.ids_per_part, self.first = ids_per_part, first

    def read(self) -> DataFrame:
        return self.table.read().drop("id_range", SOURCE_ORDER)

    def _newest(self, rows: DataFrame, *keys: str) -> DataFrame:
        pick = F.min_by if self.first else F.max_by
        return rows.groupBy(*keys, "id").agg(pick(F.struct(*rows.drop(*keys, "id").columns), SOURCE_ORDER).alias("r")).select("id", *keys, "r.*")

    def changes(self, batch: DataFrame, number: int) -> DataFrame:
        """The rows of a batch that are new or replace another one, which is in `replaced`; to be read before it is merged."""
        found = self._newest(batch.repartition("id")).withColumn("id_range", self.part)
        old = self.table.read(parts_of(batch, self.part), number).select("id", *[c for c in batch.columns if c != "id"])
        held = old.select(F.struct(*old.columns).alias("replaced"))
        new, stored = F.col(SOURCE_ORDER), F.col(f"replaced.{SOURCE_ORDER}")
        wins = stored.isNull() | ((new < stored) if self.first else (new > stored))
        return found.join(held, F.col("id").eqNullSafe(F.col("replaced.id")), "left").where(wins)

    def merge(self, batch: DataFrame, number: int) -> None:
        """Merges a batch. Its rows are moved once, together with the stored rows of the id ranges that it changes."""
        touched = parts_of(batch, self.part)
        old = self.table.read(touched, number)
        known = parts_of(old, F.col("id_range"))
        again = batch.where(self.part.isin(known)).select("id", SOURCE_ORDER)
        changed = parts_of(self.changes(again, number), F.col("id_range")) if known else []
        parts = [p for p in touched if p not in set(known) - set(changed)]

        rows = batch.withColumn("id_range", self.part).where(F.col("id_range").isin(parts)).unionByName(old.where(F.col("id_range").isin(parts)))
        # Some pieces per range, so that a task holds a small share of one.
        piece = F.coalesce(F.floor(F.col("id") / max(1, self.ids_per_part // 4)), F.lit(-1))
        by = "id_range", "piece"
        tasks = len(parts) * self.ids_per_part >> 18  # for at most 262,144 ids each, on average
        enough = tasks <= int(self.table.spark.conf.get("spark.sql.shuffle.partitions"))
        dealt = rows.withColumn("piece", piece).repartition(*(by if enough else (tasks, *by)))
        self.table.replace(self._newest(dealt, "id_range", "piece").drop("piece"), parts, number, dealt=True)
