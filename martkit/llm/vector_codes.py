"""Compress vectors into short codes: one codebook entry for each part of a vector."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import keys_side, stored, table
from martkit.llm.whole_vectors import matrix, whole_vectors

PARTS, ENTRIES, ROUNDS = 16, 64, 2


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the nearest of ``entries`` to each row of ``parts``, the lowest of equally
    near ones, and its squared distance.

    Entries are sorted by the sum of their components. From the place of its own sum, each part
    looks outward, the smaller gap first. As a squared gap over the number of components never
    exceeds the distance, the search ends once it is more than the least distance so far."""
    width, sums = parts.shape[1], entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    gone = np.iinfo(np.int64).max
    sums = np.concatenate((sums[order], [0]))
    own = parts.sum(axis=1)
    above = np.searchsorted(sums[:-1], own)
    below = above - 1
    best, least = np.zeros(len(parts), np.int64), np.full(len(parts), gone)
    rows = np.arange(len(parts))
    while rows.size:
        up = np.where(above[rows] < len(order), np.abs(sums[above[rows]] - own[rows]), gone)
        down = np.where(below[rows] >= 0, np.abs(own[rows] - sums[below[rows]]), gone)
        gap = np.minimum(up, down)
        # Compared as floats with some room, since the square of a wide gap overflows a long.
        going = (gap != gone) & (np.square(gap, dtype=np.float64) <= least[rows] * (width * (1 + 1e-9)))
        rows, rises = rows[going], (up <= down)[going]
        entry = order[np.where(rises, above[rows], below[rows])]
        above[rows] += rises
        below[rows] -= ~rises
        distance = np.square(parts[rows] - entries[entry]).sum(axis=1)
        closer = (distance < least[rows]) | ((distance == least[rows]) & (entry < best[rows]))
        best[rows[closer]], least[rows[closer]] = entry[closer], distance[closer]
    return best, least


def _sums(codebooks: np.ndarray):
    """For each entry used by a task's vectors, the number of parts and the sum of each component."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            vectors = matrix(batch.column(0), parts * width)
            for i in range(parts):
                part = vectors[:, i * width : (i + 1) * width]
                entry, _ = nearest(part, codebooks[i])
                np.add.at(count[i], entry, 1)
                np.add.at(total[i], entry, part)
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry]]
        places = [np.repeat(c, width) for c in columns] + [np.tile(np.arange(width), len(part)), total[part, entry].ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(p, pa.int64()) for p in places], ["part", "entry", "n", "place", "total"])

    return run


def train_codebooks(vectors: DataFrame, size: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) of whole vectors of one ``size``, all of which take part.

    They start as the parts of the vectors with the smallest ids. Each round moves every entry
    to the mean of the parts nearest to it, rounded down; unused entries stay. Tasks add up their
    own vectors, so that only one row for each number of the codebooks moves."""
    first = vectors.orderBy("vec_id", "embedding").limit(entries).collect()
    codebooks = np.array([r["embedding"] for r in first], np.int64).reshape(len(first), parts, size // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = vectors.select("embedding").mapInArrow(_sums(codebooks), "part long, entry long, n long, place long, total long")
        means = sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        for r in means.selectExpr("part", "entry", "place", "(total - pmod(total, n)) div n AS mean").collect():
            codebooks[r["part"], r["entry"], r["place"]] = r["mean"]
    return codebooks


def _codes(codebooks: np.ndarray):
    parts, _, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("embedding"), parts * width)
            found = [nearest(vectors[:, i * width : (i + 1) * width], codebooks[i]) for i in range(parts)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
            packed = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label")), packed, pa.array(error)], ["vec_id", "label", "code", "error"]
            )

    return run


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebooks to read them by.

    Components are scaled by 256 and rounded down first. The codes have ``vec_id``, ``label``,
    ``code`` (binary, one byte for each part: the index of its entry) and ``error`` (squared
    distance to the entries). Vectors that are NULL or hold NULL or non-finite numbers are left
    out, as are those whose size differs from the first one's (by id) or cannot be cut into
    equal parts. Repeated rows are coded like others. An empty table gives empty codebooks."""
    if not 0 < entries <= 256:
        raise ValueError("a code byte tells at most 256 entries apart")
    whole = whole_vectors(vectors.select("vec_id", "embedding", "label"))
    whole = whole.where((F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    first = whole.select("vec_id", F.size("embedding").alias("size")).orderBy("vec_id", "size").first()
    size = first["size"] if first else parts
    whole = whole.where(F.size("embedding") == size)
    codebooks = train_codebooks(whole, size, parts, entries, rounds)
    schema = f"vec_id {dict(vectors.dtypes)['vec_id']}, label {dict(vectors.dtypes)['label']}, code binary, error long"
    return whole.mapInArrow(_codes(codebooks), schema), codebooks


def vector_codes(spark, folder: str) -> DataFrame:
    """The code of every embedding with its error, the error over its label, and a digest of the
    codebooks."""
    codes, codebooks = compress(table(spark, folder, "embeddings"))
    codes = stored(codes, "vector-codes")
    by_label = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    joined = codes.join(keys_side(by_label.withColumnRenamed("label", "_label")), F.col("label").eqNullSafe(F.col("_label")))
    return joined.select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(numbers).cast("binary"), 256).alias("codebooks_sha256"),
    )
