"""Join documents whose shingle sets have a high Jaccard similarity, by PartEnum signatures.

The domain of shingles is cut into partitions, more of them than two sets in one band of sizes
can differ in. Two similar sets then agree on a whole partition, and the hash of its contents is
a signature that they share. Pairs with a common signature are checked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.groups import linked_components
from martkit.llm.shingles import mixed, shingle_sets
from martkit.llm.storage import keys_side, stored, table

# Each band of set sizes ends at this many times its start.
BAND = 1.35
# Partitions of the domain, as a multiple of the most shingles in which similar sets can differ.
SPARE = 1.25
NO_BAND = -1


def bands(percent: int, largest: int) -> list[int]:
    """Starts of the bands of set sizes, up to one beyond ``largest``."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND)))
    return starts


def signatures(shingles: np.ndarray, percent: int, starts: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """PartEnum signatures of a sorted set of shingle hashes, the band of each, and how many of that
    band any similar set must share.

    Sets r and s with a Jaccard similarity of ``percent`` differ in at most
    (100 - percent) / percent times the smaller size. A set signs for its own band and those of
    all smaller sets similar to it. Empty partitions give no signature, so where too few are
    filled to guarantee a common one, the domain is partitioned once more in another way; of
    two similar sets, the one that stops first guarantees a match, and both have come so far."""
    n = len(shingles)
    if n == 0:
        return shingles, np.empty(0, np.int32), np.empty(0, np.int32)
    out, at, needed = [], [], []
    low = int(np.searchsorted(starts, -(-n * percent // 100), "right")) - 1
    high = int(np.searchsorted(starts, n, "right")) - 1
    for band in range(low, high + 1):
        largest = starts[band + 1] - 1
        differ = min(n, largest) * (100 - percent) // percent
        parts = math.ceil(largest * (100 - percent) / percent * SPARE) + 1
        values, turn = shingles, 0
        while True:
            place = (values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
            content = np.add.reduceat(mixed(values + np.uint64(1)), first)
            name = np.uint64(band << 40 | turn << 32) + place[first]
            out.append(mixed(content ^ mixed(name)))
            at.append(np.full(len(first), band, np.int32))
            if len(first) > differ:
                break
            turn += 1
            values = np.sort(mixed(shingles ^ mixed(np.uint64([turn]))))
        # A similar set may stop at an earlier turn than this one, and share less there.
        signed = sum(len(a) for a in at if a[0] == band)
        needed.append(np.full(signed, 1 if turn else len(first) - differ, np.int32))
    return np.concatenate(out), np.concatenate(at), np.concatenate(needed)


def _signed(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = [1]
        for batch in batches:
            nodes = batch.column("node").to_numpy(zero_copy_only=False)
            found, held = [], 0
            for row, shingles in shingle_sets(batch.column("text"), words):
                if starts[-1] <= len(shingles):
                    starts = bands(percent, 4 * len(shingles) + 4)
                found.append((nodes[row], len(shingles), *signatures(shingles, percent, starts)))
                held += len(found[-1][2])
                if held > 500_000:
                    yield _signature_batch(found)
                    found, held = [], 0
            if found:
                yield _signature_batch(found)

    return run


def _signature_batch(found: list) -> pa.RecordBatch:
    """A row for each signature, and one of no band that gives the size of the set as ``needed``."""
    nodes, sizes, signs, at, needed = zip(*found)
    nodes, counts = np.array(nodes, np.int64), [len(s) for s in signs]
    columns = [
        np.concatenate((nodes, np.repeat(nodes, counts))),
        np.concatenate((nodes, np.concatenate(signs).view(np.int64))),
        np.concatenate((np.full(len(nodes), NO_BAND, np.int32), *at)),
        np.concatenate((np.array(sizes, np.int32), *needed)),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "signature", "band", "needed"])


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for _, s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])

    return run


def shingle_table(texts: DataFrame, words: int) -> DataFrame:
    """The sorted shingle hashes of each text, as bytes: ``node``, ``shingles``."""
    return texts.select("node", "text").mapInArrow(_sets(words), "node long, shingles binary")


def similarity_classes(texts: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of similar texts. ``texts`` has ``node`` (long, distinct) and ``text``; returns
    ``node``, ``size`` (distinct shingles) and ``component``, the smallest node reached by links."""
    signed = texts.select("node", "text").mapInArrow(_signed(words, percent), "node long, signature long, band int, needed int")
    # Signatures are most of the data. They move once, and only those that texts share are written.
    same, signer = Window.partitionBy("signature"), F.when(F.col("band") != NO_BAND, F.col("node"))
    ends = signed.withColumns({"x": F.min(signer).over(same), "y": F.max(signer).over(same)})
    shared = stored(ends.where((F.col("band") == NO_BAND) | (F.col("x") != F.col("y"))).drop("x", "y"), "shared-signatures")
    sizes = shared.where(F.col("band") == NO_BAND).select("node", F.col("needed").cast("long").alias("size"))
    members = shared.where(F.col("band") != NO_BAND).select(F.col("signature").alias("key"), "node", "band", "needed")
    # Texts that share a passage have a few signatures in common; similar ones have many.
    enough = members.groupBy("node", "band").agg(F.count_distinct("key").alias("found"), F.max("needed").alias("needed"))
    enough = stored(enough.where("found >= needed").select("node", "band"), "signature-enough")
    members = stored(members.join(keys_side(enough), ["node", "band"], "left_semi").select("key", "node"), "signature-members")
    nodes = stored(members.select("node").distinct(), "signature-nodes")
    near = texts.select("node", "text").join(keys_side(nodes), "node", "left_semi")
    sets = stored(shingle_table(near, words).dropDuplicates(["node"]), "shingle-sets")
    found = linked_components(members, sets, percent)
    return sizes.join(found, "node", "left").select("node", "size", F.coalesce("component", "node").alias("component"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The class of each document under Jaccard similarity of its distinct word shingles.

    ``docs`` has ``doc_id`` (long) and ``text``. Two documents link if the shingles they share
    are at least ``percent`` of all in either. Returns one row per document: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reached by links (itself included).

    Exact copies are compared once; texts are told apart by a 64-bit digest. Documents without
    words link with nothing. Repeated rows get the same answer. A class whose documents all
    lack an id has a NULL ``component_id``."""
    keyed = stored(docs.select("doc_id", F.xxhash64("text").alias("node")), "text-digests")
    least = keyed.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    copies = keyed.join(least, "node").where("first_id IS NOT NULL AND NOT doc_id <=> first_id")
    copies = stored(copies.select(F.col("node").alias("copy"), F.col("doc_id").alias("copy_id")).distinct(), "text-copies")
    texts = docs.select(F.xxhash64("text").alias("node"), "doc_id", "text").join(
        keys_side(copies), (F.col("node") == F.col("copy")) & F.col("doc_id").eqNullSafe(F.col("copy_id")), "left_anti"
    )
    classes = stored(similarity_classes(texts, words, percent).distinct(), "text-classes")
    named = keyed.join(classes, "node")
    ids = named.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(ids, "component", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def one_of_each_class(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, without those similar to one of a smaller id.
    Of rows that share an id, one stays. Rows without an id stay."""
    classes = stored(similar_documents(docs, words, percent).where("doc_id IS NOT NULL"), "document-classes")
    copies = stored(classes.where("doc_id != component_id").select(F.col("doc_id").alias("_gone")).distinct(), "similar-copies")
    kept = docs.join(keys_side(copies), F.col("doc_id") == F.col("_gone"), "left_anti")
    again = stored(classes.groupBy(F.col("doc_id").alias("_again")).count().where("count > 1").select("_again"), "repeated-ids")
    if again.isEmpty():
        return kept
    again = keys_side(again)
    single = kept.join(again, F.col("doc_id") == F.col("_again"), "left_anti")
    return single.unionByName(kept.join(again, F.col("doc_id") == F.col("_again"), "left_semi").dropDuplicates(["doc_id"]))


def document_classes(spark, folder: str) -> DataFrame:
    """Classes of documents whose 4-word shingles are at least 85 percent the same."""
    return similar_documents(table(spark, folder, "documents"), words=4, percent=85)
