"""Held-out accuracy of the toxicity score, and odd rows. Insults in made-up rows are placeholders."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from martkit.llm import toxicity
from martkit.llm.storage import table


def test_scores_rank_held_out_labels(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    got = toxicity.toxic_documents(spark, folder).where("held_out").join(table(spark, folder, "labels"), "doc_id")
    rows = got.where("toxic IS NOT NULL").select("score", "predicted", "toxic").toPandas()
    toxic, clean = rows.score[rows.toxic == 1].to_numpy(), rows.score[rows.toxic == 0].to_numpy()
    wins = (toxic[:, None] > clean).mean() + 0.5 * (toxic[:, None] == clean).mean()
    hits = rows.toxic[rows.predicted == 1]
    print("auc", wins, "precision", hits.mean(), "recall", hits.sum() / len(toxic))
    assert wins > 0.9 and hits.mean() > 0.9 and hits.sum() > 0.8 * len(toxic)


def test_odd_rows(spark):
    rows = [(i, f"plain text {i}" + (" badword" if i % 5 == 0 else "")) for i in range(400)] + [(None, None), (900, None), (901, ""), (3, "plain")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, toxicity string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 300, (F.col("text").contains("badword")).cast("int")).alias("toxic"))
    model = toxicity.train(docs, labels)
    got = toxicity.score_documents(docs, model)
    assert got.columns == docs.columns and got.count() == len(rows)
    assert got.where("toxicity >= 0.5").count() == 80 == got.where("toxicity >= 0.5 AND text LIKE '%badword%'").count()
    none = toxicity.train(docs, labels.where("toxic = 0"))
    assert toxicity.score_documents(docs, none).agg(F.max("toxicity")).first()[0] < 0.01


def test_long_and_empty_columns():
    model = toxicity.fit([np.array([1, 2], np.uint64)], [np.array([1], np.uint64)], 0.5)
    assert len(toxicity.scores(model, pa.array([], pa.string()))) == 0
    assert len(toxicity.scores(model, pa.array(["x " * 2_000_000, None]))) == 2
