"""Removal of repeated strings against a search of all 200-byte strings. Texts are made up."""

import hashlib
import random
from collections import Counter

from martkit.llm.repeated_strings import cut_repeated_strings


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def test_remains_match_brute_force(spark):
    r = random.Random(4)
    text = lambda n: "".join(r.choice("abcdeé \n") for _ in range(n))
    shared = [text(n) for n in (150, 190, 199, 200, 201, 260, 700)]
    texts = [text(r.randrange(300)) + r.choice(shared) + text(r.randrange(300)) + r.choice(shared) for _ in range(60)]
    texts += [shared[6][:350] + "x" + shared[6][350:], shared[6], shared[6], "a" * 199, "b" * 200, "c" * 201, "de" * 400, "", None, None]
    texts += [shared[5][30:229], "short", "short", text(60000) + shared[4]]
    docs = [(i, t, "x") for i, t in enumerate(texts)]
    got = cut_repeated_strings(spark.createDataFrame(docs, "doc_id long, text string, node string")).collect()
    found = {x["doc_id"]: (x["n_bytes"], x["n_removed"], x["n_spans"], x["kept_sha256"]) for x in got}
    assert len(got) == len(texts)
    assert [found[i] for i in range(len(texts))] == list(brute_force(texts))
    assert all(hashlib.sha256(x["kept"]).hexdigest() == x["kept_sha256"] for x in got)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "q" + "xy" * 150 + "z"), (1, "q" + "xy" * 150 + "z"), (None, "k" * 150)], "doc_id long, text string")
    got = sorted((x["doc_id"] or 0, x["n_removed"]) for x in cut_repeated_strings(docs).collect())
    assert got == [(0, 0), (1, 302), (1, 302)]
    assert cut_repeated_strings(docs.limit(0)).count() == 0
