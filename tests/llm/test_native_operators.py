"""Sharding, mixing, pseudonyms and benchmark overlap against brute-force computations.

All texts, personal data and benchmark items here are made up for the tests."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from martkit.llm import decontamination, mixing, pseudonyms, sharding

DOCS = "doc_id long, source string, text string"


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_shards_fit_and_split_only_where_needed(spark):
    sizes = [(i % 7 or None, 100 + i % 50) for i in range(2000)] + [(5, None), (None, 5000)] + [(3, 10)] * 500
    docs = spark.createDataFrame(sizes, "doc_id long, n long")
    out = sharding.assign_shards(docs, "doc_id", F.col("n"), shard_bytes=4000)
    assert out.count() == len(sizes)
    got = out.groupBy("shard").agg(F.sum("row_bytes").alias("b"), F.count("*").alias("n")).collect()
    assert all(r["b"] <= 4000 or r["n"] == 1 for r in got)
    sizes_by = {r["shard"]: r["b"] for r in got}
    for shard in sizes_by:  # the parent bucket of every shard is over the limit
        assert sum(b for s, b in sizes_by.items() if s.startswith(shard[:-1])) > 4000
        assert not any(o != shard and o.startswith(shard) for o in sizes_by)


def test_small_keys_stay_in_one_shard(spark):
    docs = spark.createDataFrame([(i % 300, 10) for i in range(3000)], "doc_id long, n long")
    out = sharding.assign_shards(docs, "doc_id", F.col("n"), shard_bytes=2000)
    assert out.select("doc_id", "shard").distinct().count() == 300


def test_empty_table_has_no_shards(spark):
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, n long, shard int"), "doc_id", F.col("n")).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, f"s{i % 5}" if i % 9 else None, "w " * (i % 40)) for i in range(3000)] + [(7, "a", None), (8, "a", "x y z")]
    out = {(r["doc_id"], r["source"]): r for r in mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(out) == len(rows) and out[(8, "a")]["size"] == 2 and out[(7, "a")]["size"] == 0
    total, sources = sum(r["size"] for r in out.values()), {}
    for r in out.values():
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        s = sources.setdefault(r["source"], [0, 0, r["target"], r["source_size"]])
        s[0] += r["taken"]
        s[1] += r["size"]
    assert sum(s[2] for s in sources.values()) == pytest.approx(1.5 * total)
    weights = dict(zip(sorted((k for k in sources if k), key=str) + [None], [3, 1, 2] * 3))
    level = max(s[2] / weights[k] for k, s in sources.items())
    for k, (taken, size, target, source_size) in sources.items():
        assert size == source_size and target == pytest.approx(min(2 * size, level * weights[k]))
        assert abs(taken - target) <= 40


def test_mix_of_nothing(spark):
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0
    empty = mixing.mix_sources(spark.createDataFrame([(1, None, None), (None, "a", "")], DOCS)).collect()
    assert [r["taken"] for r in empty] == [0, 0]


def test_mixed_documents_repeat_whole_rows(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "w " * 10) for i in range(200)], DOCS).withColumn("size", F.lit("kept"))
    got, mix = mixing.mixed_documents(docs), mixing.mix_sources(docs)
    assert got.columns == docs.columns
    assert got.count() * 10 == mix.agg(F.sum("taken")).first()[0]


TEXTS = [
    "Write to jane.doe7@mail.example.com or call +1 (017) 555-7713 now",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; ip 10.0.255.1 not 10.0.256.1 nor v1.2.3.4.5",
    "born 1987-02-28, not 1987-02-30; 078-05-1120 and 28.02.1987 and 02/28/1987",
    None,
    "",
    "nothing to hide: 12345 items at 3.14",
]


def test_pseudonyms_keep_format_and_links(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS * 2)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in pseudonymise_rows(docs, "k1")}
    other = {r["doc_id"]: r for r in pseudonymise_rows(docs, "k2")}
    for i, text in enumerate(TEXTS):
        new = got[i]["text"]
        assert new == got[i + len(TEXTS)]["text"]
        if i >= 3:
            assert new == text and got[i]["n_replaced"] == 0
            continue
        assert new != text and new != other[i]["text"]
        shape = lambda t: re.sub("[0-9]", "9", re.sub("[a-z]", "a", t))
        assert shape(new) == shape(text) or i == 1
    assert [got[i]["n_replaced"] for i in range(3)] == [2, 2, 4]
    card = re.findall(r"\d{4} \d{4} \d{4} \d{4}", got[1]["text"])
    assert card[0] != "4111 1111 1111 1111" and card[1] == "4111 1111 1111 1112"
    digits = [int(c) for c in card[0].replace(" ", "")]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert "10.0.256.1" in got[1]["text"] and "v1.2.3.4.5" in got[1]["text"] and "1987-02-30" in got[2]["text"]


def test_cards_next_to_other_numbers(spark):
    card, other = "4111 1111 1111 1111", "3782 822463 10005"  # made-up numbers with right check digits
    texts = [f"{card} 123", f"12 {card.replace(' ', '')}", f"2024-01-05 {card}", f"1234 {card} {other}", f"{card}-123", card]
    texts += ["1995 1996 1997 1998 1999 2000 2001 2002 2003 2004", "4111 1111 1111 1112 123"]
    rows = pseudonymise_rows(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k")
    got = {r["doc_id"]: r for r in rows}
    new = got[5]["text"]
    assert new != card and got[0]["text"] == f"{new} 123" and got[4]["text"] == f"{new}-123"
    assert got[1]["text"].startswith("12 ") and card.replace(" ", "") not in got[1]["text"]
    assert got[2]["text"].endswith(new) and "2024-01-05" not in got[2]["text"]
    assert got[3]["text"].startswith(f"1234 {new} ") and other not in got[3]["text"]
    assert [got[i]["n_replaced"] for i in range(8)] == [1, 1, 2, 2, 1, 1, 0, 0]
    assert [got[i]["text"] for i in (6, 7)] == texts[6:]


def pseudonymise_rows(docs, key):
    return pseudonyms.pseudonymise(docs, key).collect()


def test_long_runs_of_letters_are_read_once(spark):
    import time

    run = "Qk" * 1_000_000  # like an embedded picture
    docs = spark.createDataFrame([(1, f"{run} an.na@mail.example.com {run}")], "doc_id long, text string")
    started = time.time()
    new = pseudonymise_rows(docs, "k")[0]
    assert time.time() - started < 60
    assert new["n_replaced"] == 1 and new["text"].startswith(run + " ") and new["text"].endswith("@mail.example.com " + run)


def test_one_value_in_two_spellings_stays_linked(spark):
    texts = ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111", "(555) 123-4567", "+1 555.123.4567", "+1555-123-4567"]
    got = [r["text"] for r in sorted(pseudonymise_rows(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k"))]
    bare = [re.sub(r"\D", "", t) for t in got]
    assert bare[0] == bare[1] == bare[2] != "4111111111111111" and bare[3] != "5551234567"
    assert bare[4] == bare[5] == "1" + bare[3]
    assert [re.sub(r"\d", "9", t) for t in got] == [re.sub(r"\d", "9", t) for t in texts]


def test_names_outside_ascii_and_columns_of_any_name(spark):
    rows = [(1, "иван@mail.example.com josé@mail.example.com", "a", "b", 5), (2, None, None, "c", None), (3, "", "x", "y", 1)]
    docs = spark.createDataFrame(rows, "new long, text string, `row` string, `_old.x` string, n_replaced int")
    docs = docs.withColumnRenamed("_old.x", "_old")
    got = sorted(pseudonymise_rows(docs, "k"))
    assert got[0].asDict().keys() == {"new", "text", "row", "_old", "n_replaced"}
    assert "иван" not in got[0]["text"] and "é" not in got[0]["text"] and got[0]["n_replaced"] == 2
    assert tuple(got[1]) == (2, None, None, "c", 0) and tuple(got[2]) == (3, "", "x", "y", 0)
    assert pseudonymise_rows(docs.limit(0), "k") == []


def test_very_many_cards_in_one_text(spark):
    import time

    def card(i):  # made-up numbers with right check digits
        body = f"4{i:014d}"
        total = sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(map(int, body)))
        return f"{body}{-total % 10}"

    cards = [card(i) for i in range(20_000)]
    started = time.time()
    new = pseudonymise_rows(spark.createDataFrame([(1, ", ".join(cards))], "doc_id long, text string"), "k")[0]
    assert time.time() - started < 60
    assert len(set(new["text"].split(", "))) == 20_000 and new["n_replaced"] >= 19_990


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(0, 270 * 270, 1, 8).select(pseudonyms.permute_number(F.col("id"), 270, 270, "k").alias("p"))
    assert numbers.agg(F.count_distinct("p"), F.min("p"), F.max("p")).first()[:] == (72900, 0, 72899)
    codes = spark.range(1000).select(pseudonyms.permute_text(F.format_string("%03d", "id"), "k").alias("p"))
    assert codes.distinct().count() == 1000 and codes.where("p rlike '^[0-9]{3}$'").count() == 1000


def brute_hits(text, items):
    have, hit, found = words(text), set(), set()
    for item, other in items:
        w = words(other)
        n = min(len(w), 10)
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(have) - n + 1 if n else 0):
            if tuple(have[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found |= {str(item)} - {"None"}
    return len(have), len(hit), sorted(found)


@pytest.mark.parametrize("short", [True, False])
def test_benchmark_hits_match_brute_force(spark, short):
    import random

    r = random.Random(5)
    vocabulary = ["the", "The", "of", "école", "École", "x1", "9", "a", "b", "c"]
    text = lambda n: " ".join(r.choice(vocabulary) + r.choice(["", ",", "\n"]) for _ in range(n))
    items = [(i, text(r.choice([10, 11, 14, 30]))) for i in range(30)] + [(30, ""), (31, None), (100, "only of 4 words here"), (None, text(12))]
    items += [(2, items[2][1]), (40, items[3][1])]
    if short:
        items += [(50, "a B c"), (51, "zebra")]
    docs = [(i, text(r.randrange(60)) + " " + items[i % 30][1][r.randrange(9) :] + "! " + text(5)) for i in range(120)]
    greek = ["ΛΟΓΟΣ", "ΝΟΜΟΣ", "ΤΟΠΟΣ", "ΧΡΟΝΟΣ", "ΚΟΣΜΟΣ"] * 2  # lower-case sigma depends on what follows
    items.append((60, " ".join(greek)))
    docs += [(505, ".".join(greek) + ".Α"), (506, "so " + items[33][1] + " so")]
    docs += [(500, None), (501, ""), (502, "..."), (503, "A b C"), (0, docs[3][1]), (None, docs[4][1]), (504, text(20000))]
    got = decontamination.benchmark_hits(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    want = sorted(((i, *brute_hits(t, items)) for i, t in docs), key=repr)
    assert items[33][0] is None and [hit for i, _, hit, _ in want if i in (505, 506)] == [10, 12]
    assert sorted(((x["doc_id"], x["n_words"], x["n_hit"], x["items"]) for x in got), key=repr) == want


def test_no_benchmark_leaves_documents_clean(spark):
    docs = spark.createDataFrame([(1, "a b", 5)], "doc_id long, text string, n_hit int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_hits(docs, none).first()["n_hit"] == 0
    assert decontamination.without_benchmark_passages(docs, none).collect() == docs.collect()
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")
