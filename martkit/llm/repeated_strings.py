"""Remove byte strings that occur more than once in a corpus.

Every string of 200 bytes is filed under an anchor, the least hash of 32 bytes within it, so equal
strings share an anchor. Neighbouring strings with the same anchor form a run. Runs that are the same in
all texts need no closer look. Where they differ, they are cut into blocks of up to 24 strings, filed under
the bytes common to the block; only where such blocks share these bytes and still differ are strings
compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.shingles import BASE, INVERSE, mixed, power, text_slices
from martkit.llm.storage import keys_side, stored, stored_by, table

LENGTH, ANCHOR, BLOCK = 200, 32, 24
# An anchor is packed as 34 bits of its hash and 30 bits of its place, so ties take the first.
PLACE_BITS = np.uint64(30)


class _Hashes:
    """Hashes of any part of some bytes, equal for equal parts."""

    def __init__(self, data: np.ndarray) -> None:
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.add.accumulate((data.astype(np.uint64) + np.uint64(1)) * power(BASE, len(data)), out=self.total[1:])
        self.shift = power(INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.total[stop] - self.total[start]) * self.shift[start] + (stop - start).astype(np.uint64))


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values."""
    reach = 1
    while 2 * reach <= size:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[: len(values) - size + reach], values[size - reach :]) if size > reach else values


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text: first and last string, the hash of the anchor and of the run."""
    for batch in batches:
        nodes = batch.column("node").to_numpy()
        for row, data, edges in text_slices(batch.column("text")):
            hashes, found = _Hashes(data), []
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                if b - a < LENGTH:
                    continue
                place = np.arange(b - a - ANCHOR + 1)
                grams = hashes.of(a + place, a + place + ANCHOR)
                packed = (grams >> PLACE_BITS << PLACE_BITS) | place.astype(np.uint64)
                least = _least(packed, LENGTH - ANCHOR + 1)
                first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
                last = np.append(first[1:], len(least)) - 1
                anchor = (least[first] & np.uint64((1 << 30) - 1)).astype(np.int64)
                # The anchor's place in the run counts, so that only runs cut alike are the same.
                run = mixed(hashes.of(a + first, a + last + LENGTH) ^ (anchor - first).astype(np.uint64))
                key = grams[anchor].view(np.int64)
                found.append((np.full(len(first), nodes[row + i]), first, last, anchor - first, key, run.view(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], ["node", "first", "last", "lead", "key", "part"]
                )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Given runs of each text, cut into blocks by the distance from string to anchor, so that
    equal strings fall into blocks with the same common bytes."""
    for batch in batches:
        nodes, runs = batch.column("node").to_numpy(), batch.column("runs")
        for row, data, edges in text_slices(batch.column("text")):
            hashes, found = _Hashes(data), []
            for i, a in enumerate(edges[:-1]):
                first, last, lead = (runs[row + i].values.field(c).to_numpy() for c in ("first", "last", "lead"))
                most = lead // BLOCK
                count = most - (lead - (last - first)) // BLOCK + 1
                run = np.repeat(np.arange(len(first)), count)
                number = most[run] - np.arange(len(run)) + (np.cumsum(count) - count)[run]
                anchor = (first + lead)[run]
                nearest = anchor - BLOCK * number
                first, last = np.maximum(first[run], nearest - BLOCK + 1), np.minimum(last[run], nearest)
                key = mixed(hashes.of(a + nearest, a + nearest - BLOCK + 1 + LENGTH) ^ number.astype(np.uint64))
                part = mixed(hashes.of(a + first, a + last + LENGTH) ^ (anchor - first).astype(np.uint64))
                found.append((np.full(len(run), nodes[row + i]), first, last, key.view(np.int64), part.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["node", "first", "last", "key", "part"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every string in given runs of each text."""
    for batch in batches:
        nodes, runs = batch.column("node").to_numpy(), batch.column("runs")
        for row, data, edges in text_slices(batch.column("text")):
            hashes = _Hashes(data)
            for i, a in enumerate(edges[:-1]):
                place = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in runs[row + i].as_py()])
                string = hashes.of(a + place, a + place + LENGTH).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(place), nodes[row + i])), pa.array(place), pa.array(string)], ["node", "place", "string"]
                )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its repeated strings, and how much went."""
    for batch in batches:
        out = []
        for node, text, runs in zip(*(batch.column(c) for c in ("node", "text", "runs"))):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            for r in runs.as_py() or ():
                change[r["first"]] += 1
                change[r["last"] + LENGTH] -= 1
            gone = np.cumsum(change[:-1]) > 0
            spans = int(gone[:1].sum()) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            kept = data[~gone].tobytes()
            out.append((node.as_py(), len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["node", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _compared(parts: DataFrame, job: str) -> tuple[DataFrame, DataFrame]:
    """Compare neighbouring strings (``first`` to ``last`` of a ``node``) with others of the same ``key``.

    Returns those whose ``part``, the hash of them all, occurs again, so that every string in them
    repeats; and for keys with several parts one of each part, as ``runs`` by node, to look closer."""
    keys = parts.groupBy("key").agg(F.count("*").alias("n"), F.min("part").alias("x"), F.max("part").alias("y")).where("n > 1")
    keys = stored(keys.select("key", (F.col("x") != F.col("y")).alias("differ")), f"{job}-keys")
    shared = stored(parts.join(keys_side(keys), "key"), f"{job}-shared")
    place = F.struct("node", *[c for c in parts.columns if c not in ("node", "key", "part")])
    kinds = shared.where("differ").groupBy("key", "part").agg(F.count("*").alias("n"), F.min(place).alias("one"))
    kinds = stored(kinds, f"{job}-kinds")
    again = shared.where("differ").join(kinds.where("n > 1").select("key", "part"), ["key", "part"], "left_semi")
    same = shared.where("NOT differ").unionByName(again).select("node", "first", "last")
    one = kinds.select("one.*")
    closer = one.groupBy("node").agg(F.collect_list(F.struct(*[c for c in one.columns if c != "node"])).alias("runs"))
    return same, stored(closer, f"{job}-open")


def cut_repeated_strings(docs: DataFrame) -> DataFrame:
    """What is left of each text of ``docs`` (``doc_id``, ``text``) without repeated strings.

    A byte goes if a string of 200 bytes that covers it starts anywhere else too, in the same
    or in another document. Texts are UTF-8 bytes; NULL is empty. Returns one row per document:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches), ``kept_sha256`` and ``kept``
    (binary). Rows with the same text are copies of each other, even with the same id."""
    keyed = stored(docs.select("doc_id", F.xxhash64("text").alias("node")), "string-texts")
    copies = stored(keyed.groupBy("node").agg(F.count("*").alias("n"), F.min("doc_id").alias("least")).where("n > 1"), "string-copies")
    others = keyed.join(copies, "node").where("least IS NOT NULL AND NOT doc_id <=> least").select(F.col("node").alias("copy"), F.col("doc_id").alias("copy_id"))
    others = stored(others.distinct(), "string-other-copies")
    texts = docs.select(F.xxhash64("text").alias("node"), "doc_id", "text").join(
        keys_side(others), (F.col("node") == F.col("copy")) & F.col("doc_id").eqNullSafe(F.col("copy_id")), "left_anti"
    ).select("node", "text")
    # Texts meet their runs three times; in buckets they are moved once.
    texts = stored_by(texts, "node", "string-texts-by-digest")
    schema = "node long, first long, last long, key long, part long"
    runs = stored(texts.mapInArrow(_runs, schema.replace("key", "lead long, key")), "string-runs")
    same_runs, closer = _compared(runs, "string-runs")
    blocks = stored(texts.join(closer, "node").select("node", "text", "runs").mapInArrow(_blocks, schema), "string-blocks")
    same_blocks, closer = _compared(blocks, "string-blocks")
    strings = texts.join(closer, "node").select("node", "text", "runs").mapInArrow(_strings, "node long, place long, string long")
    strings = stored(strings, "strings")
    twice = strings.groupBy("string").count().where("count > 1").select("string")
    single = strings.join(twice, "string", "left_semi").select("node", F.col("place").alias("first"), F.col("place").alias("last"))
    gone = same_runs.unionByName(same_blocks).unionByName(single).groupBy("node").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    gone = stored(gone, "string-removals")
    schema = "node long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    cut = texts.join(gone, "node", "left").select("node", "text", "runs").mapInArrow(_cut, schema).dropDuplicates(["node"])
    all_gone = (F.col("n") > 1) & (F.col("n_bytes") >= LENGTH)
    return keyed.join(cut, "node").join(copies.select("node", "n"), "node", "left").select(
        "doc_id",
        "n_bytes",
        F.when(all_gone, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(all_gone, F.lit(1)).otherwise(F.col("n_spans")).cast("long").alias("n_spans"),
        F.when(all_gone, F.sha2(F.lit(""), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256"),
        F.when(all_gone, F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
    )


def document_remains(spark, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    return cut_repeated_strings(table(spark, folder, "documents")).drop("kept")
