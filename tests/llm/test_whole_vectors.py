"""Hard negatives and vector codes against brute force over made-up vectors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martkit.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD_ROWS = [
    (9001, None, 1),
    (9002, [0.1] * 15 + [None], 1),
    (9003, [float("nan")] * 16, 2),
    (9004, [float("inf")] * 16, 2),
    (9005, [3e38] * 16, 2),
]


def made_up(seed: int, rows: int = 700, size: int = 16) -> list[tuple]:
    """Vectors around a few centres, some equal, some zero; ids have gaps."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(6, size))
    x = (centres[r.integers(0, 6, rows)] + r.normal(size=(rows, size)) * r.choice([0.05, 0.5, 2], (rows, 1))) * 0.2
    x[:40], x[40:45] = x[60:100], 0
    ids = r.permutation(rows * 3)[:rows]
    return [(int(i), [float(v) for v in e], int(k)) for i, e, k in zip(ids, x.astype(np.float32), r.integers(0, 4, rows))]


def brute_negatives(rows: list[tuple], every: int) -> set[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(np.int64)
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = whole @ whole[a]
        best = [int(i) for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in best if labels[i] == labels[a]][:5]:
            fits = [n for n in best if labels[n] != labels[a] and 30 * scores[p] <= 100 * scores[n] <= 90 * scores[p]]
            out |= {(ids[a], ids[p], k, ids[n], scores[p], scores[n]) for k, n in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_hard_negatives_match_brute_force(spark, seed):
    rows = made_up(seed)
    shorter = [(30_000 + i, [0.5] * 8, 1) for i in range(3)]
    odd = [(9006, [0.1] * 16, None), (None, [0.1] * 16, 1), *ODD_ROWS, *shorter, *rows[:50]]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == brute_negatives(rows, 10)


def block_of(vectors: np.ndarray, labels: np.ndarray) -> tuple[hard_negatives.Block, pa.Table]:
    towards = {vectors.shape[1]: hard_negatives._directions(vectors)}
    columns = {"vec_id": np.arange(len(vectors)), "label": labels, "vector": list(vectors), "size": np.full(len(vectors), vectors.shape[1])}
    batch = pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})
    rows = pa.Table.from_batches(hard_negatives._measure(towards)([batch]))
    return hard_negatives.Block(rows, vectors.shape[1]), rows


@pytest.mark.parametrize("same_label", [True, False])
def test_cells_of_a_block_keep_every_score_in_bounds_and_find_the_best(same_label, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 16)
    r = np.random.default_rng(3)
    vectors = np.concatenate((r.integers(-90, 90, (500, 8)), r.integers(-3, 3, (200, 8)), np.zeros((5, 8), int)))
    labels = r.integers(0, 3, len(vectors))
    block, rows = block_of(vectors, labels)
    low, high = block.bounds(rows["length"].to_numpy(), np.stack(rows["angles"].to_numpy()))
    scores = vectors @ block.vectors.T
    assert (np.maximum.reduceat(scores, block.starts, axis=1) <= high).all()
    assert (np.minimum.reduceat(scores, block.starts, axis=1) >= low).all()

    windows = np.sort(r.integers(-9000, 9000, (len(vectors), 3, 2)), axis=2)
    anchors = rows.append_column("lows", pa.array(list(windows[:, :, 0]))).append_column("highs", pa.array(list(windows[:, :, 1])))
    want, scores = set(), vectors @ vectors.T
    for (a, w), (least, most) in zip(np.ndindex(len(vectors), 3), windows.reshape(-1, 2)):
        fits = (scores[a] >= least) & (scores[a] <= most) & ((labels == labels[a]) == same_label) & (np.arange(len(vectors)) != a)
        order = np.lexsort((np.arange(len(vectors)), -scores[a]))
        want |= {(a, w, n, scores[a, n]) for n in order[fits[order]][:4]}
    assert set(zip(*(x.tolist() for x in block.best(anchors, 8, same_label, 4)))) == want


def test_no_negatives_without_vectors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame(ODD_ROWS[:4], SCHEMA), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def brute_codes(rows: list[tuple], parts: int, entries: int, rounds: int):
    rows = sorted(rows, key=lambda r: r[:2])
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(np.int64)
    cut = whole.reshape(len(rows), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distance = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = distance.argmin(axis=2)
        for p, e in np.ndindex(*books.shape[:2]):
            own = cut[codes[:, p] == e, p]
            if len(own) and not last:
                books[p, e] = [int(t) // len(own) for t in own.sum(axis=0)]
    return {(r[0], bytes(c.tolist()), int(d)) for r, c, d in zip(rows, codes, distance.min(axis=2).sum(axis=1))}, books


@pytest.mark.parametrize("rows,parts,entries", [(700, 4, 64), (700, 16, 7), (20, 8, 64)])
def test_codes_match_brute_force(spark, rows, parts, entries):
    data = made_up(4)[:rows]
    given = data + data[:5]
    odd = [*ODD_ROWS, (90_000, [0.5] * 32, 1), (90_001, [], 1), (90_002, [0.5] * 3, 1)]
    codes, books = vector_codes.compress(spark.createDataFrame(given + odd, SCHEMA), parts, entries)
    want, want_books = brute_codes(given, parts, entries, 2)
    got = codes.collect()
    assert (books == want_books).all()
    assert {(r["vec_id"], bytes(r["code"]), r["error"]) for r in got} == want
    assert len(got) == len(given)


def test_nearest_entry_prefers_the_lower_index():
    r = np.random.default_rng(5)
    for spread in (2, 5, 1000, 2**28):
        parts, entries = r.integers(-spread, spread, (400, 4)), r.integers(-spread, spread, (64, 4))
        distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
        entry, least = vector_codes.nearest(parts, entries)
        assert (entry == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


def test_no_codes_without_vectors(spark):
    codes, books = vector_codes.compress(spark.createDataFrame(ODD_ROWS[:4], SCHEMA))
    assert codes.count() == 0 and books.size == 0
