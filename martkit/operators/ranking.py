"""Exact order statistics without a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUTS = 1000


def values_at(df: DataFrame, column: str, ranks: Sequence[int]) -> list[int]:
    """The values of a whole-number column at ``ranks`` (1 is the smallest) of its sorted order.

    Counts rows in a thousand equal ranges, keeps the range that each rank falls into, and cuts
    it again until it holds a single value. Each pass is one aggregate of at most a thousand rows
    per rank; the number of passes depends on the spread of the values, not on the rows."""
    ends = df.agg(F.min(column).alias("low"), F.max(column).alias("high")).first()
    spans = [(ends["low"], ends["high"], rank) for rank in ranks]
    while any(low < high for low, high, _ in spans):
        # For each open span: where it begins, how wide its ranges are, and the rank within it.
        open_ = {i: (low, high, -(-(high - low + 1) // CUTS)) for i, (low, high, _) in enumerate(spans) if low < high}
        value = F.col(column)
        cells = [
            F.when(value.between(low, high), F.struct(F.lit(i).alias("span"), F.floor((value - low) / F.lit(width).cast("decimal(20,0)")).cast("int").alias("range")))
            for i, (low, high, width) in open_.items()
        ]
        counts = df.select(F.explode(F.array_compact(F.array(*cells))).alias("c")).groupBy("c.span", "c.range").count().collect()
        for i, (low, high, width) in open_.items():
            rank = spans[i][2]
            for r in sorted((r for r in counts if r["span"] == i), key=lambda r: r["range"]):
                if rank <= r["count"]:
                    start = low + r["range"] * width
                    spans[i] = (start, min(high, start + width - 1), rank)
                    break
                rank -= r["count"]
    return [low for low, _, _ in spans]
