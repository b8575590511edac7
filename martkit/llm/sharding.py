"""Cut a table into shards of bounded size by extendible hashing.

Each row gets an index of 62 bits: 31 from the hash of its key, then 31 that differ between
rows of one key. A bucket is a prefix of the index. Starting from one bucket, only those over
the byte limit split on another bit. The directory maps every prefix of the deepest level to
its bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import keys_side, stored, table

SHARD_BYTES = 64 * 1024 * 1024
INDEX_BITS = 62
ROUND_BITS = 12
DIRECTORY_BROADCAST_BITS = 16


def _prefix(index: str, bits: int):
    return F.shiftright(F.col(index), INDEX_BITS - bits)


def _leaves(cells: DataFrame, low: int, high: int, limit: int) -> DataFrame:
    """The shallowest prefixes of ``low`` to ``high`` bits whose rows fit the limit.

    ``cells`` holds bytes and rows by prefix of ``high`` bits. A prefix is a bucket if it fits
    (or cannot be split, having one row) and its parent does not."""
    levels = cells.select(F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"), "cell", "bytes", "rows")
    sums = stored(
        levels.groupBy("depth", F.expr(f"shiftright(cell, {high} - depth)").alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
        ),
        "shard-directory",
    ).withColumn("fits", (F.col("bytes") <= limit) | (F.col("rows") == 1) | (F.col("depth") == INDEX_BITS))
    parents = sums.where(~F.col("fits")).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
    roots = sums.where(F.col("fits") & (F.col("depth") == low))
    split = sums.where("fits").withColumn("parent", F.shiftright("prefix", 1)).join(parents, ["depth", "parent"])
    return roots.unionByName(split.drop("parent"))


def assign_shards(docs: DataFrame, key: str, size, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return ``docs`` with ``shard`` (string: the bits of its bucket), ``shard_depth`` (number
    of bits) and ``row_bytes`` (``size``, 0 if NULL); columns of those names are replaced.

    Every shard's rows sum to at most ``shard_bytes``, except a shard of one row that is larger
    itself. Rows of one key stay together unless they alone exceed the limit; then they split
    on the further bits. A NULL key is a key like any other. Repeated rows are all kept. An
    empty table gives an empty result. Rows are written once before they are counted, since
    the bits that tell copies apart depend on their place in the scan."""
    key_bits = F.shiftright(F.xxhash64(F.lit("key"), F.col(key)), 33).bitwiseAND((1 << 31) - 1)
    row_bits = F.shiftright(F.xxhash64(F.lit("row"), F.col("_row")), 33).bitwiseAND((1 << 31) - 1)
    kept = [c for c in docs.columns if c not in ("shard", "shard_depth", "row_bytes")]
    rows = stored(
        docs.withColumn("row_bytes", F.coalesce(size.cast("long"), F.lit(0)))
        .withColumn("_row", F.monotonically_increasing_id())
        .select(*kept, "row_bytes", F.shiftleft(key_bits, 31).bitwiseOR(row_bits).alias("_index")),
        "shard-rows",
    )
    total = rows.agg(F.sum("row_bytes")).first()[0] or 0
    depth = min(INDEX_BITS, max(4, math.ceil(math.log2(total / shard_bytes + 1)) + 4))
    low, open_rows, directories = 0, rows, []
    while True:
        cells = open_rows.groupBy(_prefix("_index", depth).alias("cell")).agg(
            F.sum("row_bytes").alias("bytes"), F.count("*").alias("rows")
        )
        leaves = stored(_leaves(cells, low, depth, shard_bytes), "shard-buckets")
        directory = leaves.select(
            F.expr(
                f"explode(sequence(shiftleft(prefix, {depth} - depth), shiftleft(prefix + 1, {depth} - depth) - 1))"
            ).alias("_cell"),
            F.expr("lpad(bin(prefix), depth, '0')").alias("shard"),
            F.col("depth").alias("shard_depth"),
        )
        directories.append((depth, stored(directory, "shard-cells")))
        over = stored(
            cells.join(directories[-1][1], F.col("cell") == F.col("_cell"), "left_anti").select("cell"), "shard-open"
        )
        if over.isEmpty():
            break
        open_rows = open_rows.join(keys_side(over), _prefix("_index", depth) == F.col("cell"), "left_semi")
        low, depth = depth, min(INDEX_BITS, depth + ROUND_BITS)
    out = rows
    for i, (bits, cells) in enumerate(directories):
        side = cells.select(
            F.col("_cell").alias(f"_c{i}"), F.col("shard").alias(f"_s{i}"), F.col("shard_depth").alias(f"_d{i}")
        )
        # A directory of one level holds at most 2 to the power of its bits.
        side = F.broadcast(side) if i == 0 and bits <= DIRECTORY_BROADCAST_BITS else side
        out = out.join(side, _prefix("_index", bits) == F.col(f"_c{i}"), "left")
    levels = range(len(directories))
    return out.select(
        *kept,
        F.coalesce(*[F.col(f"_s{i}") for i in levels]).alias("shard"),
        F.coalesce(*[F.col(f"_d{i}") for i in levels]).alias("shard_depth"),
        "row_bytes",
    )


def document_shards(spark, folder: str) -> DataFrame:
    """The shard of every document, by the bytes of its text."""
    docs = table(spark, folder, "documents").select("doc_id", F.octet_length("text").alias("n_bytes"))
    return assign_shards(docs, "doc_id", F.col("n_bytes")).drop("n_bytes")
