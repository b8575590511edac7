"""Merges of a source table into a keyed target table, as DataFrames.

``upsert``: keys in both sides take every attribute from the source (even NULL) and keep the
target's first-load timestamp; source-only keys are inserted with the load time; target-only
keys are unchanged. ``insert_new``: only source keys absent from the target are added.

Both return the complete merged table plus a ``_action`` column ('insert', 'update' or
'keep') from which a writer counts what the merge did. Keys are unique on both sides, so the
full outer join has no hot key whatever the data's skew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTION = "_action"
MAX_WORDS = 1 << 21


class MergeKeyError(ValueError):
    """The merge source has a NULL or repeated key; nothing was changed."""


def timestamp_literal(ts: datetime | str, type_name: str = "timestamp_ntz"):
    """A timestamp constant without time zone (no session time zone applies)."""
    text = ts.isoformat(sep=" ") if isinstance(ts, datetime) else ts
    return F.lit(text).cast(type_name)


def align_to(source: DataFrame, target: DataFrame, columns: list[str]) -> DataFrame:
    """Source columns by name, cast to the target's types."""
    types = {f.name: f.dataType for f in target.schema.fields}
    return source.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in columns])


def mark_possible(df: DataFrame, keys: DataFrame, key: str, n: int) -> DataFrame:
    """``df`` with ``_possible``: false only where its key is surely not among the ``n`` keys in ``keys``.

    Each key sets one of at least 16 ``n`` bits (up to 134 million), held in words that every task
    gets. So most rows of a large table can be told from the few that a join must look at."""
    words = min(max(n // 4, 1), MAX_WORDS)
    place = F.pmod(F.xxhash64(key), F.lit(64 * words))
    bit = place.bitwiseAND(63).cast("int")
    placed = keys.select(F.shiftright(place, 6).alias("_word"), bit.alias("_bit"))
    bits = placed.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    marked = df.withColumn("_word", F.shiftright(place, 6)).join(F.broadcast(bits), "_word", "left")
    return marked.withColumn("_possible", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits")


def source_key_stats(source: DataFrame, key: str) -> DataFrame:
    """(rows, null_keys, repeated_keys): what must be 0 before merging on ``key``."""
    per_key = source.groupBy(key).agg(F.count("*").alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n") - 1)), F.lit(0)).alias(
            "repeated_keys"
        ),
    )


def check_source_keys(source: DataFrame, key: str, name: str = "source") -> None:
    """Raise ``MergeKeyError`` when the source has a NULL or repeated key."""
    s = source_key_stats(source, key).first()
    if s["null_keys"] or s["repeated_keys"]:
        raise MergeKeyError(f"{name}: {s['null_keys']} NULL and {s['repeated_keys']} repeated {key} values")


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    attributes: list[str],
    load_ts: datetime | str,
    audit_column: str | None = "loaded_at",
) -> DataFrame:
    """The merged table (target's columns, in order) plus ``_action``."""
    src = align_to(source, target, [key, *attributes])
    s = src.select(key, *[F.col(a).alias(f"_src_{a}") for a in attributes], F.lit(True).alias("_in_source"))
    t = target.withColumn("_in_target", F.lit(True))
    joined = t.join(s, key, "full_outer")
    in_s, in_t = F.col("_in_source").isNotNull(), F.col("_in_target").isNotNull()
    types = {f.name: f.dataType for f in target.schema.fields}
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.col(key))
        elif c in attributes:
            out.append(F.when(in_s, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
        elif c == audit_column:
            out.append(F.when(in_t, F.col(c)).otherwise(timestamp_literal(load_ts).cast(types[c])).alias(c))
        else:
            out.append(F.col(c))
    action = F.when(in_s & in_t, F.lit("update")).when(in_s, F.lit("insert")).otherwise(F.lit("keep"))
    return joined.select(*out, action.alias(ACTION))


def insert_new(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target rows unchanged plus source rows whose key the target lacks, with ``_action``."""
    src = align_to(source, target, target.columns)
    new = src.join(target.select(key), key, "left_anti").select(*target.columns)
    return target.withColumn(ACTION, F.lit("keep")).unionByName(new.withColumn(ACTION, F.lit("insert")))


def action_counts() -> list:
    """Aggregates counting inserted and updated rows of a merged table."""
    return [
        F.count_if(F.col(ACTION) == "insert").alias("inserted"),
        F.count_if(F.col(ACTION) == "update").alias("updated"),
    ]


def change_report(
    source: DataFrame, target: DataFrame, key: str, attributes: list[str]
) -> DataFrame:
    """Per key on either side: (key, status, changed_columns, differing attribute names).

    status is 'new', 'target_only', 'changed' (any attribute differs, NULL equal to NULL) or
    'unchanged'."""
    src = align_to(source, target, [key, *attributes])
    s = src.select(key, *[F.col(a).alias(f"_s_{a}") for a in attributes], F.lit(True).alias("_in_s"))
    t = target.select(key, *[F.col(a).alias(f"_t_{a}") for a in attributes], F.lit(True).alias("_in_t"))
    j = s.join(t, key, "full_outer")
    diffs = [(a, ~F.col(f"_s_{a}").eqNullSafe(F.col(f"_t_{a}"))) for a in attributes]
    n_changed = sum((F.when(d, 1).otherwise(0) for _, d in diffs), F.lit(0))
    in_s, in_t = F.col("_in_s").isNotNull(), F.col("_in_t").isNotNull()
    status = (
        F.when(in_s & ~in_t, F.lit("new"))
        .when(~in_s & in_t, F.lit("target_only"))
        .when(n_changed > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        key,
        status.alias("status"),
        *[F.col(f"_s_{a}") for a in attributes],
        *[F.col(f"_t_{a}") for a in attributes],
        *[d.alias(f"_d_{a}") for a, d in diffs],
        F.when(in_s & in_t, n_changed).otherwise(0).cast("int").alias("changed_columns"),
    )
