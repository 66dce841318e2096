"""Places of rows in a total order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillbox.runtime import checkpointed


def numbered(rows: DataFrame, order: list[Column], into: str) -> DataFrame:
    """``rows`` with their place in ``order``, from 0. They are spread by ranges of it and fixed by a checkpoint;
    the rows before each partition are counted from one row per partition."""
    fixed = checkpointed(rows.sparkSession, rows.repartitionByRange(*order).sortWithinPartitions(*order))
    at = F.monotonically_increasing_id()  # partition and place within it
    placed = fixed.withColumns({"_part": F.shiftright(at, 33), "_at": at.bitwiseAND((1 << 33) - 1)})
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return placed.join(parts, "_part").withColumn(into, F.col("_before") + F.col("_at")).drop("_part", "_at", "_before")
