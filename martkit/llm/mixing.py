"""Mix sources to target weights by weighted fair queueing.

Each source's documents are shuffled and served one after another, again from the start when
all are served. A document's virtual time is the number of its source's words served by then,
divided by the source's target. Sorted by virtual time, the sources advance side by side, and
the mix ends where the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.running import running_total
from martkit.llm.storage import keys_side, stored, table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MOST_PASSES = 2


def word_count(text: str):
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _targets(sources: DataFrame, weights: tuple[int, ...], budget_share: float, most: int) -> tuple[DataFrame, float]:
    """Each source's share of the budget by weight, at most ``most`` times its size; what a full
    source cannot take is shared among the others. Returns the targets and the budget."""
    ranked = running_total(sources.withColumn("one", F.lit(1)), [], ["source"], "one", "place")
    turn = (F.col("place") - 1) % len(weights) + 1
    ranked = stored(
        ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))), "mix-sources"
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap, level, full = most * F.col("source_size"), 0.0, -1
    while True:
        at_cap = F.col("weight") * level >= cap
        now = ranked.agg(
            F.count_if(at_cap).alias("full"),
            F.coalesce(F.sum(F.when(at_cap, cap)), F.lit(0)).alias("used"),
            F.coalesce(F.sum(F.when(~at_cap, F.col("weight"))), F.lit(0)).alias("weight"),
        ).first()
        if now["full"] == full or not now["weight"]:
            break
        full, level = now["full"], (budget - now["used"]) / now["weight"]
    target = F.least(F.col("weight") * F.lit(level), cap.cast("double"))
    return ranked.select("source", "source_size", target.alias("target")), budget


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    most_passes: int = MOST_PASSES,
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``. Sources in code point order, NULL last,
    get ``weights`` in turn. The budget is ``budget_share`` times all words. Returns one row per
    document: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies``
    (0 to ``most_passes``), ``taken`` (words, repeats counted) and ``row_hash``.

    Documents are taken whole. One counts as served when half of it is, so that a source ends
    within half a document of its target on either side. Documents without words are taken 0
    times. Repeated rows count separately. The shuffle is a hash, so reruns agree."""
    row_hash = F.xxhash64("doc_id", "source", "text")
    rows = stored(docs.select("doc_id", "source", word_count("text").alias("size"), row_hash.alias("row_hash")), "mix-sizes")
    sources = stored(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-source-sizes")
    targets, budget = _targets(sources, weights, budget_share, most_passes)
    shuffled = rows.withColumn("shuffle_key", F.xxhash64(F.lit("mix"), "row_hash"))
    served = running_total(shuffled, ["source"], ["shuffle_key", "doc_id", "size"], "size", "served")
    goal = targets.withColumnRenamed("source", "_source")
    served = stored(served.join(goal, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mix-served")

    def time(turn):
        return (turn * F.col("source_size") + F.col("served") - F.col("size") / 2) / F.nullif(F.col("target"), F.lit(0.0))

    turns = served.where("size > 0").select(
        "size", "shuffle_key", F.explode(F.array(*[time(F.lit(i)) for i in range(most_passes)])).alias("time")
    )
    queue = running_total(turns.where("time IS NOT NULL"), [], ["time", "shuffle_key"], "size", "total")
    end = queue.where(F.col("total") - F.col("size") / 2 <= budget).agg(F.max("time")).first()[0]
    in_mix = [F.when((F.col("size") > 0) & (time(F.lit(i)) <= F.lit(end)), 1).otherwise(0) for i in range(most_passes)]
    copies = sum(in_mix[1:], in_mix[0])
    return served.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "row_hash"
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every column of ``docs``, each document as often as the mix takes it.
    Rows equal in id, source and text are taken equally often."""
    taken = mix_sources(docs, **options)
    copies = stored(
        taken.groupBy(F.col("row_hash").alias("_row"))
        .agg(F.round(F.avg("copies")).cast("int").alias("_copies"))
        .where("_copies > 0"),
        "mix-copies",
    )
    joined = docs.join(keys_side(copies), F.xxhash64("doc_id", "source", "text") == F.col("_row"))
    return joined.withColumn("_copy", F.explode(F.expr("sequence(1, _copies)"))).select(*docs.columns)


def document_mix(spark, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mix = mix_sources(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
