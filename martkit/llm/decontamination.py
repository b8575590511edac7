"""Find benchmark passages in documents by winnowed fingerprints.

A window is 10 consecutive words of a benchmark item. Of the 5-word hashes in every window the
least is kept, so each window found in both texts leaves the same fingerprint in both. Texts
that share a fingerprint are compared window by window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import keys_side, stored, table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
GRAM = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


# Arrays built here are unnested by the outer forms of explode: for the plain ones Spark infers a
# filter on the array's size, and repeats the whole computation in it.


def _hashes(text, fold=lambda w: w):
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(fold(w)))


def _pair_hash(a, b):
    return F.xxhash64(a, b)


def _lesser(a, b):
    return F.least(a, b)


def _joined(df: DataFrame, name: str, left: str, right: str, by: int, combine) -> DataFrame:
    """Add an array whose item i combines item i of ``left`` and item i + ``by`` of ``right``."""
    later = F.slice(F.col(right), by + 1, F.greatest(F.size(right), F.lit(0)))
    return df.withColumn(name, F.zip_with(F.col(left), later, combine))


def _grams(df: DataFrame, size: int, name: str) -> DataFrame:
    """Add the hashes of ``size`` consecutive items of ``_words``, doubling the reach each step.
    Items near the end cover fewer words."""
    reach, current = 1, "_words"
    for bit in bin(size)[3:]:
        df, reach, current = _joined(df, f"{name}{2 * reach}", current, current, reach, _pair_hash), 2 * reach, f"{name}{2 * reach}"
        if bit == "1":
            df, reach, current = _joined(df, f"{name}{reach + 1}", current, "_words", reach, _pair_hash), reach + 1, f"{name}{reach + 1}"
    return df.withColumn(name, F.col(current))


def _winnowed(df: DataFrame, name: str) -> DataFrame:
    """Add the distinct least 5-word hashes of all 10-word windows (6 hashes in each)."""
    df = _grams(df, GRAM, "_gram")
    df = _joined(df, "_min2", "_gram", "_gram", 1, _lesser)
    df = _joined(df, "_min4", "_min2", "_min2", 2, _lesser)
    df = _joined(df, "_min6", "_min4", "_min4", 2, _lesser)
    return df.withColumn(name, F.array_distinct("_min6"))


def _windows(df: DataFrame, length: int, keep: list[str]) -> DataFrame:
    """One row per window of ``length`` words: its place and its hash."""
    grams = _grams(df, length, "_gram")
    whole = F.slice("_gram", 1, F.greatest(F.size("_words") - (length - 1), F.lit(0)))
    return grams.select(*keep, F.posexplode_outer(whole).alias("place", "window")).where("window IS NOT NULL").withColumn("length", F.lit(length))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlap of each document with the benchmark.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Returns one
    row per document: ``doc_id``, ``text_key`` (digest of the text), ``n_words``, ``n_hit`` (words
    inside any benchmark window), and ``items`` (ids, as sorted strings, of the items with such
    windows). An item of fewer than 10 words is one window; one without words matches nothing.
    Items without an id count for ``n_hit`` but are not listed. NULL texts have no words. Copies
    of a text are searched once."""
    exact = F.translate("text", UPPER, LOWER)
    items = stored(
        benchmark.select("item_id", _hashes(exact).alias("_words"), _hashes(F.col("text"), F.lower).alias("_low")),
        "benchmark-words",
    )
    lengths = sorted(
        r[0] for r in items.select(F.least(F.size("_words"), F.lit(WINDOW)).alias("n")).where("n > 0").distinct().collect()
    )
    windows = [_windows(items.where((F.size("_words") == n) if n < WINDOW else (F.size("_words") >= n)), n, ["item_id"]) for n in lengths]
    key = F.md5(F.col("text").cast("binary")).alias("text_key")
    counted = docs.select("doc_id", key, F.coalesce(F.regexp_count(exact, F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    if not lengths:
        return counted.select("*", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    wanted = stored(reduce(DataFrame.unionByName, windows).select("length", "window", "item_id").distinct(), "benchmark-windows")

    # Searching lower-cased words, which is faster, finds every exact match, and some others that are
    # dropped below. Whole texts won't do: how a letter is lowered can depend on the next word.
    low_items = items.select("item_id", F.col("_low").alias("_words"))
    low_docs = docs.select(key, _hashes(F.col("text"), F.lower).alias("_words"))

    def prints(df: DataFrame, keep: list) -> DataFrame:
        found = [_winnowed(df, "_prints").select(*keep, F.explode_outer("_prints").alias("print"))] if WINDOW in lengths else []
        found += [_windows(df, n, keep).select(*keep, F.xxhash64("length", "window").alias("print")) for n in lengths if n < WINDOW]
        return reduce(DataFrame.unionByName, found)

    known = stored(prints(low_items, []).distinct(), "benchmark-prints")
    found = stored(prints(low_docs, ["text_key"]).join(keys_side(known), "print", "left_semi").select("text_key").distinct(), "benchmark-candidates")
    suspects = docs.select(key, "text").join(keys_side(found), "text_key", "left_semi")
    suspects = stored(suspects.groupBy("text_key").agg(F.first("text").alias("text")).select("text_key", _hashes(exact).alias("_words")), "benchmark-suspects")
    side = keys_side(wanted.select("length", "window").distinct())
    hits = stored(
        reduce(DataFrame.unionByName, [_windows(suspects, n, ["text_key"]) for n in lengths]).join(side, ["length", "window"], "left_semi"),
        "benchmark-hits",
    )
    covered = hits.select("text_key", F.explode(F.expr("sequence(place, place + length - 1)")).alias("word")).distinct()
    words = covered.groupBy("text_key").agg(F.count("*").alias("n_hit"))
    shared = hits.select("text_key", "length", "window").distinct().join(keys_side(wanted), ["length", "window"])
    by_item = shared.where("item_id IS NOT NULL").select("text_key", F.col("item_id").cast("string").alias("item")).distinct()
    listed = by_item.groupBy("text_key").agg(F.sort_array(F.collect_list("item")).alias("items"))
    by_text = stored(words.join(listed, "text_key", "left"), "benchmark-overlap")
    return counted.join(by_text, "text_key", "left").select(
        "doc_id", "text_key", "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that share no window with the benchmark."""
    dirty = stored(benchmark_hits(docs, benchmark).where("n_hit > 0").select(F.col("text_key").alias("_dirty")).distinct(), "contaminated")
    return docs.join(keys_side(dirty), F.md5(F.col("text").cast("binary")) == F.col("_dirty"), "left_anti")


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark."""
    hits = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
