"""Keep one row per key, chosen deterministically.

The survivor is the first row of its key in a fixed order. Batch jobs rank with
``row_number`` over a window and keep rank 1; Spark plans that as a per-partition top-1
(``WindowGroupLimit``) before the shuffle and another after it, so a key holding a third of
all rows is cut to one row per input partition before it moves.

Streaming jobs cannot use window functions; they keep the survivor in state with a ``min``
aggregate over a struct of ranking terms that orders exactly like the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.dates import epoch_micros

Term = tuple[str, Column]


def survivor_columns(df: DataFrame, key: str, landed_at: str = "landed_at", source_file: str = "source_file") -> list[str]:
    """Tie-break columns after the landing columns: every other column in table order."""
    return [c for c in df.columns if c not in (key, landed_at, source_file) and not c.startswith("__")]


def survivor_order(
    df: DataFrame,
    key: str,
    preferred: Sequence[Column] = (),
    landed_at: str = "landed_at",
    source_file: str = "source_file",
) -> list[Column]:
    """The landing-order ranking as sort expressions: ``preferred`` first, then the latest
    ``landed_at``, then the smallest ``source_file``, then every other column in table order,
    NULLs last throughout."""
    order = list(preferred)
    if landed_at in df.columns:
        order.append(F.col(landed_at).desc_nulls_last())
    if source_file in df.columns:
        order.append(F.col(source_file).asc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in survivor_columns(df, key, landed_at, source_file)]
    return order


def keep_first_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``key`` value (NULL is one key): the first row in ``order``.
    Columns and their order are kept."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def survivor_terms(
    df: DataFrame,
    key: str,
    preferred: Sequence[Term] = (),
    landed_at: str = "landed_at",
    source_file: str = "source_file",
) -> list[Term]:
    """The same ranking as ``survivor_order``, as named struct terms for a ``min`` aggregate.
    A term named after a column carries that column's value."""
    terms: list[Term] = list(preferred)
    if landed_at in df.columns:
        ts = F.col(landed_at)
        terms += [(f"__null_{landed_at}", ts.isNull()), (f"__neg_{landed_at}", -epoch_micros(ts)), (landed_at, ts)]
    for c in ([source_file] if source_file in df.columns else []) + survivor_columns(df, key, landed_at, source_file):
        terms += [(f"__null_{c}", F.col(c).isNull()), (c, F.col(c))]
    return terms


def keep_min_per_key(df: DataFrame, key: str, terms: Sequence[Term]) -> DataFrame:
    """One row per key by a ``min`` aggregate over the ranking terms; usable in streaming
    aggregations, where it keeps each key's current survivor in state. Terms named after a
    column supply that column's value; other columns ride along after the terms."""
    named = {name for name, _ in terms}
    carried = [c for c in df.columns if c != key and c not in named]
    ranked = F.struct(*[col.alias(name) for name, col in terms], *[F.col(c) for c in carried])
    best = df.groupBy(key).agg(F.min(ranked).alias("_kept"))
    return best.select(*[F.col(key) if c == key else F.col(f"_kept.`{c}`").alias(c) for c in df.columns])
