"""Find, for pairs of similar vectors, the most similar ones of other labels."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.storage import stored
from martkit.llm.whole_vectors import matrix, whole_vectors

POSITIVES, NEGATIVES = 5, 10
# Scores of negatives lie between these percentages of the positive's.
LOWEST, HIGHEST = 30, 90
# Directions to which angles are stored; they are picked from so many vectors.
DIRECTIONS, SAMPLED = 16, 4096
# Vectors held by one task, and the least number of blocks, so that several executors work.
BLOCK_BYTES, LEAST_BLOCKS = 64 * 1024 * 1024, 12
CELL_ROWS, ANCHOR_ROWS = 256, 256
# Room for rounding in angles, which are least exact near 0 and 180 degrees.
SLACK = 1e-6
ANY = (-(2**62), 2**62)


def _directions(sample: np.ndarray) -> np.ndarray:
    """Unit vectors picked one by one, each as far as possible from those before it."""
    lengths = np.linalg.norm(sample.astype(float), axis=1)
    unit = sample[lengths > 0] / lengths[lengths > 0, None]
    if not len(unit):
        return np.zeros((1, sample.shape[1]))
    picked, near = [0], unit @ unit[0]
    while len(picked) < min(DIRECTIONS, len(unit)):
        picked.append(int(near.argmin()))
        near = np.maximum(near, unit @ unit[picked[-1]])
    return unit[picked]


def _measure(directions: dict[int, np.ndarray]):
    """Add each vector's length and its angles to the directions for its size. A size without
    directions gets one that tells nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                own = batch.filter(pa.array(sizes == size))
                towards = directions.get(size, np.zeros((1, size)))
                vectors = matrix(own.column("vector"), size).astype(float)
                length = np.linalg.norm(vectors, axis=1)
                cosine = vectors @ towards.T / np.where(length > 0, length, 1)[:, None]
                angles = pa.array(list(np.arccos(np.clip(cosine, -1, 1))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(length), angles], [*own.schema.names, "length", "angles"])

    return run


class Block:
    """Vectors in cells of a few hundred with similar angles, searched by whole-number score."""

    def __init__(self, rows: pa.Table, size: int) -> None:
        angles = matrix(rows["angles"], len(rows["angles"][0]))
        near = angles.argmin(axis=1)
        order = np.lexsort((angles[np.arange(len(angles)), near], near))
        self.ids, self.labels = rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]
        self.vectors, length, angles = matrix(rows["vector"], size)[order], rows["length"].to_numpy()[order], angles[order]
        self.starts = np.arange(0, len(order), CELL_ROWS)
        self.low, self.high = np.minimum.reduceat(angles, self.starts), np.maximum.reduceat(angles, self.starts)
        self.shortest, self.longest = np.minimum.reduceat(length, self.starts), np.maximum.reduceat(length, self.starts)

    def bounds(self, length: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each cell can have with each anchor.

        By the triangle inequality for angles, two vectors are at least as far apart as their
        angles to any direction differ, and at most as far as these add up to."""
        least, most = np.zeros((len(length), len(self.starts))), np.full((len(length), len(self.starts)), np.pi)
        for own, low, high in zip(angles.T[:, :, None], self.low.T, self.high.T):
            np.maximum(least, np.maximum(low - own, own - high), out=least)
            np.minimum(most, np.minimum(own + high, 2 * np.pi - own - low), out=most)
        closest, furthest = np.cos(np.maximum(least - SLACK, 0)), np.cos(np.minimum(most + SLACK, np.pi))
        top = closest * np.where(closest > 0, self.longest, self.shortest) * length[:, None]
        bottom = furthest * np.where(furthest > 0, self.shortest, self.longest) * length[:, None]
        room = SLACK * self.longest * length[:, None] + 1
        return bottom - room, top + room

    def best(self, anchors: pa.Table, size: int, same_label: bool, most: int) -> tuple[np.ndarray, ...]:
        """For each window of scores of each anchor, the ``most`` best rows inside it: numbers of
        the anchor and the window, ids and scores. Only cells that may hold such a row are scored,
        the most promising first."""
        vectors, ids, labels = matrix(anchors["vector"], size), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        windows = len(anchors["lows"][0])
        low, high = (matrix(anchors[c], windows).copy() for c in ("lows", "highs"))
        bottom, top = self.bounds(anchors["length"].to_numpy(), matrix(anchors["angles"], self.low.shape[1]))
        found = [np.empty(0, np.int64)] * 3
        for cell in np.argsort(-top.max(axis=0), kind="stable"):
            open_ = (top[:, cell, None] >= low) & (bottom[:, cell, None] <= high)
            own = np.flatnonzero(open_.any(axis=1))
            if not own.size:
                continue
            rows = slice(self.starts[cell], self.starts[cell] + CELL_ROWS)
            scores = _products(vectors[own], self.vectors[rows])
            fits = (labels[own, None] == self.labels[rows]) == same_label
            fits &= ids[own, None] != self.ids[rows]
            new = []
            for w in range(windows):
                a, r = np.nonzero(fits & (scores >= low[own, w, None]) & (scores <= high[own, w, None]))
                new.append((own[a] * windows + w, self.ids[rows][r], scores[a, r]))
            groups, others, scores = (np.concatenate((f, *n)) for f, n in zip(found, zip(*new)))
            order = np.lexsort((others, -scores, groups))
            groups, others, scores = groups[order], others[order], scores[order]
            place = np.arange(len(groups)) - np.searchsorted(groups, groups)
            found = [x[place < most] for x in (groups, others, scores)]
            # Once a window is full, only rows that are as good as its last one count.
            full = place == most - 1
            low.reshape(-1)[groups[full]] = scores[full]
        return found[0] // windows, found[0] % windows, found[1], found[2]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; as floats, which is faster, where every sum stays exact."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _search(same_label: bool, most: int):
    """Rows come sorted by block, the vectors of each before the anchors that visit it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, block, key = [], None, None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            marks = np.stack([rows["block"].to_numpy(), rows["size"].to_numpy(), rows["is_anchor"].to_numpy()], axis=1)
            cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist(), len(marks)]
            for start, end in zip(cuts, cuts[1:]):
                part, now = rows.slice(start, end - start), tuple(marks[start][:2].tolist())
                if now != key:
                    waiting, block, key = [], None, now
                if not marks[start][2]:
                    waiting.append(part)
                    continue
                if waiting:
                    block, waiting = Block(pa.concat_tables(waiting), now[1]), []
                for at in range(0, part.num_rows if block else 0, ANCHOR_ROWS):
                    anchors = part.slice(at, ANCHOR_ROWS)
                    anchor, window, other, score = block.best(anchors, now[1], same_label, most)
                    columns = [anchors["vec_id"].to_numpy()[anchor], window, other, score]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "place", "vec_id", "score"])

    return run


def _best(rows: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, most: int) -> DataFrame:
    """The best ``most`` rows for each anchor and window: ``anchor_id``, ``place`` (of the window),
    ``vec_id``, ``score`` and ``rank``. Every anchor visits every block of rows; the best of each
    block are then ranked together."""
    none = F.array().cast("array<bigint>")
    rows = rows.withColumns({"is_anchor": F.lit(False), "lows": none, "highs": none})
    visits = anchors.withColumns({"is_anchor": F.lit(True), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    dealt = rows.unionByName(visits).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "size", "is_anchor")
    found = dealt.mapInArrow(_search(same_label, most), "anchor_id long, place long, vec_id long, score long")
    best_first = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor) -> DataFrame:
    """Hard negatives for the anchors among ``vectors`` (``vec_id`` long, ``embedding``, ``label``).

    Components are scaled by 256 and rounded down; scores are inner products, ties go to the
    smaller id. The positives of an anchor are its 5 best rows of the same label, itself left out.
    For each, the negatives are the 10 best rows of other labels with scores of 30 to 90 percent
    of the positive's. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; pairs without such rows are left out.

    Rows with a NULL id or label, or a vector that is NULL or holds NULL or non-finite numbers,
    take no part. Vectors of different sizes never meet. Of rows with one id, the first by
    label, then vector, counts. An empty table gives an empty result."""
    whole = whole_vectors(vectors.select("vec_id", "label", F.col("embedding").alias("vector")), "vector")
    whole = whole.where("vec_id IS NOT NULL AND label IS NOT NULL")
    rows = whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = rows.select("vec_id", F.xxhash64("row.label").alias("label"), "row.vector", F.size("row.vector").alias("size"))
    rows = stored(rows, "negatives-vectors")
    total = rows.agg(F.coalesce(F.sum(F.col("size") * 8 + 200), F.lit(0))).first()[0]
    blocks = max(LEAST_BLOCKS, math.ceil(total / BLOCK_BYTES))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED).select("size", "vector").collect()
    directions = {
        size: _directions(np.array([r["vector"] for r in sample if r["size"] == size], np.int64).reshape(-1, size) if size else np.zeros((1, 0)))
        for size in {r["size"] for r in sample}
    }
    measured = rows.mapInArrow(_measure(directions), "vec_id long, label long, vector array<bigint>, size int, length double, angles array<double>")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    measured = stored(measured.withColumn("block", block), "negatives-angles")
    anchors = measured.where(is_anchor).drop("block")
    anywhere = {name: F.array(F.lit(limit).cast("bigint")) for name, limit in zip(("lows", "highs"), ANY)}
    positives = stored(_best(measured, anchors.withColumns(anywhere), blocks, True, POSITIVES), "negatives-positives")
    # Whole scores from 30 to 90 percent of the positive's; none where it is below 0.
    windows = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("best"))
    low = F.transform("best", lambda p: F.ceil(p["score"] * F.lit(LOWEST).cast("decimal(3,0)") / 100).cast("bigint"))
    high = F.transform("best", lambda p: F.floor(p["score"] * F.lit(HIGHEST).cast("decimal(3,0)") / 100).cast("bigint"))

    def padded(limits, limit):
        return F.concat(limits, F.array_repeat(F.lit(limit).cast("bigint"), F.lit(POSITIVES) - F.size("best")))

    windows = windows.select(F.col("anchor_id").alias("vec_id"), padded(low, ANY[1]).alias("lows"), padded(high, ANY[0]).alias("highs"))
    negatives = _best(measured, anchors.join(windows, "vec_id"), blocks, False, NEGATIVES)
    named = positives.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(named, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
