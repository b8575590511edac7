"""Find paragraphs and passages that repeat across documents.

Paragraphs are compared whole, by MinHash bands and an exact check. In what remains without their
later copies, passages that repeat word for word are found wherever they begin and end: of the
hashes of 25 words in every window of 50 words the least is looked up, which is the same wherever
the window stands, and the windows that share it are compared by a hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martkit.llm.groups import components, linked_components
from martkit.llm.shingles import mixed, shingle_hashes, text_slices, window_hashes, word_hashes
from martkit.llm.similar_documents import shingle_table
from martkit.llm.storage import keys_side, stored, table

WORDS = 5
PERCENT = 80
# Shorter paragraphs, such as headings, repeat by chance and stay.
LEAST_WORDS = 25
# At 80 percent similarity, 20 bands of 4 hashes miss one pair in 40,000.
BANDS, ROWS = 20, 4
# Words of a passage that counts as repeated within paragraphs that differ, and of a part of it.
PASSAGE, PART = 50, 25
# Paragraphs are handed on in batches of about this many characters.
BATCH_CHARS = 1 << 23


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """MinHash bands of each paragraph that has enough words."""
    factors = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        nodes = batch.column("node").to_numpy()
        for row, data, edges in text_slices(batch.column("text")):
            words, at, _ = word_hashes(data, edges)
            long = np.flatnonzero(np.diff(at) >= LEAST_WORDS)
            if not len(long):
                continue
            shingles = shingle_hashes(words, WORDS)
            # Shingles that would cross into the next paragraph are left out.
            spans = np.column_stack((at[long], at[long + 1] - WORDS + 1)).ravel()
            spans = spans if spans[-1] < len(shingles) else spans[:-1]
            keys = []
            for band in range(BANDS):
                key = np.full(len(long), band, np.uint64)
                for factor in factors[band * ROWS : (band + 1) * ROWS]:
                    key = mixed(key ^ np.minimum.reduceat(shingles * factor, spans)[::2])
                keys.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(nodes[row + long], BANDS)), pa.array(np.concatenate(keys))], ["node", "key"]
            )


def _paragraph_spans(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Line number, start, stop and text of each paragraph with enough words: a long line, or
    consecutive shorter ones as one."""
    at, run, words = 0, [], 0
    for place, line in enumerate([*text.split("\n"), ""]):
        found = len(line.encode().split(None, LEAST_WORDS - 1))
        if 0 < found < LEAST_WORDS:
            run.append((place, at, line))
            words += found
        else:
            if words >= LEAST_WORDS:
                yield run[0][0], run[0][1], at - 1, " ".join(part for _, _, part in run)
            run, words = [], 0
            if found:
                yield place, at, at + len(line), line
        at += len(line) + 1


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["place", "start", "stop", "text"]

    def packed(batch: pa.RecordBatch, rows: list[int], found: list) -> pa.RecordBatch:
        columns = [pa.array(v, t) for v, t in zip(zip(*found), (pa.int32(), pa.int32(), pa.int32(), pa.string()))]
        keys = batch.select(["doc_id", "text_key"]).take(pa.array(rows))
        return pa.RecordBatch.from_arrays([*keys.columns, *columns], ["doc_id", "text_key", *names])

    for batch in batches:
        rows, found, held = [], [], 0
        for row, text in enumerate(batch.column("text")):
            for span in _paragraph_spans(text.as_py() or ""):
                rows.append(row)
                found.append(span)
                held += len(span[3])
            if held > BATCH_CHARS:
                yield packed(batch, rows, found)
                rows, found, held = [], [], 0
        if found:
            yield packed(batch, rows, found)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")


def _id_type(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long"


def paragraphs(docs: DataFrame) -> DataFrame:
    """The paragraphs of at least 25 words: ``doc_id``, ``text_key`` (digest of the whole text),
    ``place`` (line number from 0), ``start`` and ``stop`` (characters of the text), ``text`` and
    its digest ``node``. Consecutive lines of fewer words are one paragraph, as in wrapped text."""
    cut = _keyed(docs).mapInArrow(_cut, f"{_id_type(docs)}, place int, start int, stop int, text string")
    return cut.withColumn("node", F.xxhash64("text"))


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """Every occurrence of paragraphs that occur more than once in the same or a similar form.

    ``docs`` has ``doc_id`` and ``text``. Paragraphs are lines of at least 25 words, or consecutive
    shorter lines with as many together; two are similar if 80 percent of their distinct 5-word
    shingles are shared. Returns ``doc_id``, ``text_key`` (digest of the text), ``place`` (line
    number from 0), ``start`` and ``stop`` (characters of the text, from 0), ``class_id`` and
    ``kept``, true for the first occurrence of the class by id and place. Documents without such
    paragraphs do not appear, nor do rows without an id. Equal rows are one document."""
    # Stored, so that no task cuts and hashes texts in two Python processes at once.
    lines = stored(paragraphs(docs), "paragraphs")
    bands = stored(lines.select("node", "text").mapInArrow(_banded, "node long, key long"), "paragraph-bands")
    shared = bands.groupBy("key").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x != y").select("key")
    members = stored(bands.join(keys_side(stored(shared, "shared-bands")), "key").distinct(), "band-members")
    nodes = stored(members.select("node").distinct(), "band-nodes")
    near = lines.select("node", "text").join(keys_side(nodes), "node", "left_semi")
    sets = stored(shingle_table(near, WORDS).groupBy("node").agg(F.first("shingles").alias("shingles")), "paragraph-shingles")
    classes = linked_components(members, sets, PERCENT)
    found = lines.where("doc_id IS NOT NULL").drop("text").join(classes, "node", "left")
    found = found.withColumn("class_id", F.coalesce("component", "node")).select("doc_id", "text_key", "place", "start", "stop", "class_id")
    found = stored(found.distinct(), "paragraph-classes")
    order = F.struct("doc_id", "start", "text_key")
    first = found.groupBy("class_id").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    return found.join(first, "class_id").select(*found.columns, (order == F.col("first")).alias("kept"))


def _gone(repeated: DataFrame) -> DataFrame:
    """The spans of later copies in each text: ``_id``, ``_key``, ``_gone``."""
    spans = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("_gone")
    return stored(repeated.where("NOT kept").groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(spans), "repeated-spans")


def _rest(text: str, gone: list[dict] | None) -> list[tuple[int, str]]:
    """What is left between the spans, in order: where each part starts, and the part."""
    out, at = [], 0
    for span in gone or []:
        if span["start"] > at:
            out.append((at, text[at : span["start"]]))
        at = max(at, span["stop"])
    return [*out, (at, text[at:])]


def _windows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For slices of the texts without their spans: row of each window of 50 words, the least hash
    of its parts, the hash of all its words, its line, and where it starts and stops."""
    rows, offsets, lines, parts = [], [], [], []
    for row, (text, gone) in enumerate(zip(batch.column("text"), batch.column("_gone"))):
        text = text.as_py() or ""
        for at, part in _rest(text, gone.as_py()):
            rows.append(row)
            offsets.append(at)
            lines.append(text.count("\n", 0, at))
            parts.append(part)
    rows, offsets, lines = np.array(rows), np.array(offsets), np.array(lines)
    for first, data, edges in text_slices(pa.array(parts, pa.large_string())):
        words, at, starts = word_hashes(data, edges)
        if len(words) < PASSAGE:
            continue
        least, reach = window_hashes(words, PART), 1
        while reach < PASSAGE - PART + 1:
            step = min(reach, PASSAGE - PART + 1 - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        # Windows that would cross into the next part are left out.
        part = np.repeat(np.arange(len(edges) - 1), np.diff(at))[: len(least)]
        inside = np.flatnonzero(np.arange(len(least)) + PASSAGE <= at[part + 1])
        part = part[inside]
        chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        breaks = np.concatenate(([0], np.cumsum(data == 10)))
        begin = starts[inside]
        stop = np.minimum(np.append(starts, len(data))[inside + PASSAGE], edges[part + 1])
        base = offsets[first + part] - chars[edges[part]]
        line = lines[first + part] + breaks[begin] - breaks[edges[part]]
        yield rows[first + part], part, least[inside], window_hashes(words, PASSAGE)[inside], line, base + chars[begin], base + chars[stop]


def _least_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least hash of each window, once for windows in a row that have it in common."""
    for batch in batches:
        for row, part, least, *_ in _windows(batch):
            new = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (part[1:] != part[:-1])))[: len(least)])
            keys = batch.select(["doc_id", "text_key"]).take(pa.array(row[new]))
            yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(least[new].view(np.int64))], ["doc_id", "text_key", "least"])


def _shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows whose least hash is among those listed for their text."""
    for batch in batches:
        shared = batch.column("_shared")
        for row, _, least, window, *places in _windows(batch):
            edges = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1], [True]))) if len(row) else [0]
            keep = [a + np.flatnonzero(np.isin(least[a:b].view(np.int64), shared[int(row[a])].values.to_numpy())) for a, b in zip(edges, edges[1:])]
            keep = np.concatenate([*keep, np.empty(0, np.int64)]).astype(np.int64)
            keys = batch.select(["doc_id", "text_key"]).take(pa.array(row[keep]))
            places = [pa.array(p[keep].astype(np.int32)) for p in places]
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, pa.array(window[keep].view(np.int64)), *places], ["doc_id", "text_key", "window", "place", "start", "stop"]
            )


def _repeated_passages(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Every occurrence of passages of at least 50 words that repeat word for word outside the
    spans ``gone``. Occurrences that overlap in one text do not count as repeated."""
    texts = _keyed(docs.where("doc_id IS NOT NULL"))
    texts = texts.join(keys_side(gone), (F.col("doc_id") == F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    texts = texts.select("doc_id", "text_key", "text", "_gone")
    ids = _id_type(docs)
    least = stored(texts.mapInArrow(_least_parts, f"{ids}, least long"), "passage-parts")
    shared = stored(least.groupBy("least").count().where("count > 1").select("least"), "shared-parts")
    listed = least.join(keys_side(shared), "least").groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    listed = stored(listed.agg(F.collect_set("least").alias("_shared")), "passage-texts")
    some = texts.join(keys_side(listed), (F.col("doc_id") == F.col("_id")) & (F.col("text_key") == F.col("_key"))).drop("_id", "_key")
    windows = some.mapInArrow(_shared_windows, f"{ids}, window long, place int, start int, stop int").distinct()
    windows = stored(windows, "passage-windows")
    first = windows.groupBy("window").agg(F.min(F.struct("doc_id", "text_key", "start", "stop")).alias("first"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").drop("n"), "first-passages")
    same = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    found = windows.join(keys_side(first), "window").withColumn("kept", same & (F.col("start") == F.col("first.start")))
    found = stored(found.where(F.col("kept") | ~same | (F.col("start") >= F.col("first.stop"))).drop("first"), "passage-copies")
    copied = stored(found.where("NOT kept").select("window").distinct(), "copied-passages")
    found = found.join(keys_side(copied), "window", "left_semi")
    # Windows that overlap or touch are one passage.
    text = Window.partitionBy("doc_id", "text_key", "kept").orderBy("start")
    reached = F.max("stop").over(text.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("_new", F.when(F.col("start") <= reached, 0).otherwise(1)).withColumn("_passage", F.sum("_new").over(text))
    passage = ["doc_id", "text_key", "kept", "_passage"]
    found = stored(found.withColumn("least", F.min("window").over(Window.partitionBy(*passage))), "passages")
    spans = found.groupBy(*passage, "least").agg(F.min("place").alias("place"), F.min("start").alias("start"), F.max("stop").alias("stop"))
    classes = components(found.select(F.col("window").alias("a"), F.col("least").alias("b")))
    return spans.join(classes, F.col("least") == F.col("node"), "left").select(
        "doc_id", "text_key", "place", "start", "stop", F.coalesce("component", "least").alias("class_id"), "kept"
    )


def repeated_text(docs: DataFrame) -> DataFrame:
    """Every occurrence of repeated paragraphs, and of repeated passages in what remains without
    their later copies.

    Passages are at least 50 words that repeat word for word, also inside paragraphs that differ
    and across line breaks. Columns are those of ``repeated_paragraphs``. A passage can overlap a
    paragraph or passage that is kept; what they have in common stands in an earlier place too.
    A passage that repeats with changes inside paragraphs that differ is found only as far as 50
    words in a row are the same."""
    similar = stored(repeated_paragraphs(docs), "similar-paragraphs")
    return similar.unionByName(_repeated_passages(docs, _gone(similar)))


@F.arrow_udf(StringType())
def _without(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """The texts without the spans. Lines of which nothing is left go with their line break."""
    out = []
    for text, spans in zip(texts.to_pylist(), gone.to_pylist()):
        if text is not None and spans:
            lines, at = [], 0
            for line in text.split("\n"):
                own = [{k: v - at for k, v in s.items()} for s in spans if s["start"] < at + len(line) and s["stop"] > at]
                own = [{"start": max(s["start"], 0), "stop": s["stop"]} for s in own]
                left = "".join(part for _, part in _rest(line, own))
                if left.strip() or not own:
                    lines.append(left)
                at += len(line) + 1
            text = "\n".join(lines)
        out.append(text)
    return pa.array(out, pa.string())


def without_repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without the later copies of repeated paragraphs and
    passages."""
    gone = _gone(repeated_text(docs))
    same = (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(_without("text", "_gone"))
    return docs.join(gone, same, "left").withColumn("text", text).select(*docs.columns)


def document_paragraphs(spark, folder: str) -> DataFrame:
    """Repeated paragraphs and passages of all documents."""
    return repeated_text(table(spark, folder, "documents"))
