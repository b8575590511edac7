"""Document classes and repeated paragraphs against brute force. All texts are made up here."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from martkit.llm import repeated_paragraphs as rp
from martkit.llm.groups import components
from martkit.llm.shingles import shingle_sets
from martkit.llm.similar_documents import bands, one_of_each_class, signatures, similar_documents
from martkit.llm.storage import stored


def word_list(text):
    return (text or "").encode().lower().split()


def shingles(text, n):
    w = word_list(text)
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


def classes(sets, percent):
    """Smallest key reached by links, by comparing all pairs."""
    label = {k: k for k in sets}

    def root(k):
        while label[k] != k:
            k = label[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {k: root(k) for k in keys}


def near_copies(seed, bases=12, copies=14):
    r = random.Random(seed)
    out = []
    for _ in range(bases):
        base = [f"w{r.randrange(400)}" for _ in range(r.choice([3, 5, 8, 12, 30, 80, 300]))]
        for _ in range(copies):
            text = list(base)
            for _ in range(r.choice([0, 0, 1, 1, 2, len(base) // 40 + 1])):
                at = r.randrange(len(text) + 1)
                text[at : at + r.choice([0, 1])] = [f"x{r.randrange(10**6)}"] * r.choice([0, 1])
            out.append("\n".join(text) if r.random() < 0.2 else " ".join(text).upper())
    return out


def test_shingle_sets_match_plain_python():
    texts = [None, "", " \t\n", "A b", "é É x\x0bY", "a b c d e a b c d e", "z" * 3_000_000 + " b", "one two three four five"] * 2
    got = dict(shingle_sets(pa.array(texts, pa.string())[1:], 4))
    assert [len(got[i]) for i in range(len(texts) - 1)] == [len(shingles(t, 4)) for t in texts[1:]]
    one, two = (list(shingle_sets(pa.array([t]), 2))[0][1] for t in ("x A b y", "q a B"))
    assert len(np.intersect1d(one, two)) == 1


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_signature(percent):
    r = np.random.default_rng(3)
    starts = bands(percent, 5000)
    for _ in range(3000):
        n = int(r.choice([1, 2, 4, 5, 6, 7, 9, 15, 40, 200, 1000]))
        base = r.integers(0, 2**64, n, np.uint64)
        differ = n * (100 - percent) // 100
        lost = int(r.integers(0, differ + 1))
        other = np.concatenate((base[lost:], r.integers(0, 2**64, int(r.integers(0, differ - lost + 1)), np.uint64)))
        if 100 * (n - lost) < percent * (n + len(other) - (n - lost)):
            continue
        a, b = (signatures(np.unique(x), percent, starts) for x in (base, other))
        shared = set(a[0].tolist()) & set(b[0].tolist())
        assert shared, (n, lost, len(other))
        for signs, at, needed in (a, b):  # in some band, both have as many in common as either needs
            common = [x in shared for x in signs.tolist()]
            assert any(np.sum(common & (at == k)) >= needed[at == k].max() for k in set(at.tolist()))


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_document_classes_match_brute_force(spark, words, percent):
    texts = near_copies(words) + [None, None, "", "  ", "one", "ONE", "two"]
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    want = classes({i: shingles(t, words) for i, t in docs}, percent)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = similar_documents(table, words, percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(shingles(t, words)) for i, t in docs}


def test_repeated_rows_and_missing_ids(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (3, "A B C D E F"), (None, "a b c d e f"), (None, "q r s t"), (9, None)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, node int, component int")
    got = sorted(((r["doc_id"], r["component_id"]) for r in similar_documents(docs).collect()), key=repr)
    assert got == sorted([(5, 3), (5, 3), (3, 3), (None, 3), (None, None), (9, 9)], key=repr)
    kept = one_of_each_class(docs.unionByName(docs.where("doc_id = 9")))
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=repr) == sorted([3, 9, None, None], key=repr)
    assert similar_documents(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300) if i != 150] + [(7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(edges).collect()}
    assert got == {i: 0 if i <= 150 else 151 for i in range(301)}


def test_repeated_paragraphs(spark):
    r = random.Random(1)
    text = lambda n: " ".join(f"w{r.randrange(5000)}" for _ in range(n))
    shared, near = text(60), text(200)
    edited = near.split()
    edited[50:52] = ["new"]
    docs = [(1, text(50) + "\n" + shared), (2, shared.upper() + "\n" + text(30)), (3, near), (4, "short line\n" + " ".join(edited))]
    docs += [(5, "short line\n" + text(70)), (6, None), (7, ""), (None, shared), (8, shared + "\n" + shared), (8, shared + "\n" + shared)]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, node string")
    got = sorted((x["doc_id"], x["place"], x["kept"]) for x in rp.repeated_paragraphs(table).collect())
    assert got == [(1, 1, True), (2, 0, False), (3, 0, True), (4, 1, False), (8, 0, False), (8, 1, False)]
    left = {x["doc_id"]: x["text"] for x in rp.without_repeated_paragraphs(table).collect()}
    assert left[1] == docs[0][1] and left[4] == "short line" and left[8] == "" and left[6] is None
    assert rp.repeated_paragraphs(table.limit(0)).count() == 0


def test_repeated_passages_within_other_text(spark):
    r = random.Random(4)
    text = lambda n: " ".join(f"aé{r.randrange(5000)}" for _ in range(n))
    wrap = lambda t, n: "\n".join(" ".join(t.split()[i : i + n]) for i in range(0, len(t.split()), n))
    passage, short, wrapped = text(50), text(49), text(40)
    a, b, c, d = text(90), text(70), text(30), text(60)
    docs = [(1, f"{a} {passage} {b}\n{short} {text(60)}"), (2, f"top\n{c} {passage.replace('a', 'A')} {d}"), (3, f"{text(80)} {short} {text(60)}")]
    docs += [(4, wrap(f"{text(30)} {passage} {text(33)}", 9)), (5, wrapped), (6, wrap(wrapped, 12)), (7, f"{text(9)} " * 30)]
    docs += [(2, text(150))]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    rows = rp.repeated_text(table).collect()
    texts = dict(docs[:-1])
    got = sorted((x["doc_id"], x["kept"], " ".join(texts[x["doc_id"]][x["start"] : x["stop"]].lower().split())) for x in rows if x["doc_id"] != 7)
    assert got == [(1, True, passage.lower()), (2, False, passage.lower()), (4, False, passage.lower()), (5, True, wrapped), (6, False, wrapped)]
    assert len({x["class_id"] for x in rows if x["doc_id"] < 5}) == 1
    assert {x["doc_id"]: x["place"] for x in rows if x["doc_id"] in (1, 2, 6)} == {1: 0, 2: 1, 6: 0}
    left = [x["text"] for x in rp.without_repeated_paragraphs(table).orderBy("doc_id").collect()]
    assert docs[0][1] in left and f"top\n{c} {d}" in left and docs[-1][1] in left and "" in left


def test_bands_find_nearly_all_similar_paragraphs(spark):
    texts = [t for t in near_copies(11, 60, 8) if len(t.split()) >= rp.LEAST_WORDS]
    want = classes({i: shingles(t, 5) for i, t in enumerate(texts)}, 80)
    docs = spark.createDataFrame([(i, t.replace("\n", " ")) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {x["doc_id"] for x in rp.repeated_paragraphs(docs).collect()}
    groups = {i for i, c in want.items() if list(want.values()).count(c) > 1}
    assert found <= groups and len(found) >= 0.99 * len(groups)


def test_kept_results_leave_no_shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        found = files.getAllFiles()
        return {n for n in (found.apply(i).getName() for i in range(found.size())) if n.startswith("shuffle_")}

    before = shuffled()
    kept = stored(spark.range(1000).repartition(4, "id"), "released")
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert kept.count() == 1000
