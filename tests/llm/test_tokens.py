"""Token ids against the tokenizer library, and the way back."""

import base64
import os
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martkit.llm import byte_pairs, tokens


@pytest.fixture(scope="module")
def vocabulary() -> tuple[bytes, ...]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_pairs.read_tokens(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: i for i, token in enumerate(vocabulary)}
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def encoded(pairs: byte_pairs.BytePairs, texts: list[str | None]) -> list[list[int]]:
    return [ids_of(ids) for ids in pairs.encode(pa.array(texts, pa.string())).to_pylist()]


def ids_of(encoded: bytes) -> list[int]:
    return [int.from_bytes(encoded[i : i + 4], "little") for i in range(0, len(encoded), 4)]


ODD_TEXTS = [
    "",
    " ",
    "a",
    "I'll say: they've 12 cats'  \n\n\t x",
    "<|endoftext|>",
    "naïve café, 中文字 и русский ½ ²",
    "  \x85\x1c mixed spaces ​",
    "a" * 5000,
    "ab" * 3001 + "c",
    "-=" * 400 + "!" * 333,
    "ethanol" * 900,
    "😀" * 50 + "é" * 300,
]


def test_odd_texts_match_the_library(vocabulary, library):
    got = encoded(byte_pairs.BytePairs(vocabulary), [*ODD_TEXTS, None])
    assert got == [library.encode_ordinary(t) for t in ODD_TEXTS] + [[]]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("aeinrst' 19\n.,éж中") | st.characters(codec="utf-8"), max_size=200), max_size=5))
def test_any_text_matches_the_library_and_comes_back(vocabulary, library, texts):
    pairs = byte_pairs.byte_pairs(vocabulary)
    assert encoded(pairs, texts) == [library.encode_ordinary(t) for t in texts]
    assert pairs.decode(pairs.encode(pa.array(texts, pa.string()))).to_pylist() == [t.encode() for t in texts]


def test_long_texts_are_cut_where_pieces_end(vocabulary, library, monkeypatch):
    for chars, text in product((1, 7, 50), ("They're  on 3 boats;\n\n  it's  fine " * 40, " It's one\nof 30\tlines, " * 50)):
        whole = library.encode_ordinary(text)
        monkeypatch.setattr(byte_pairs, "PASSAGE_CHARS", chars)
        monkeypatch.setattr(byte_pairs, "KNOWN_PIECES", 3)
        assert encoded(byte_pairs.BytePairs(vocabulary), [text, None, text]) == [whole, [], whole]


def test_a_lower_rank_that_arises_from_a_merge_comes_first():
    """In this vocabulary, merging b and c makes a pair of a lower rank than their own."""
    letters = tuple(bytes([b]) for b in range(256))
    made_up = (*letters, b"abc", b"bcb", b"bc")
    ranks = {token: i for i, token in enumerate(made_up)}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    pairs = byte_pairs.BytePairs(made_up)
    for text in ("abcbc", "bcbcbc", "bcbcabcbcb" * 40, "abcbcbcb" * 55):
        assert encoded(pairs, [text]) == [library.encode_ordinary(text)]


def test_rows_and_other_columns_stay(spark, vocabulary, library):
    rows = [(1, "two words", "x"), (1, "two words", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = tokens.tokenise(docs, vocabulary)
    assert got.columns == ["doc_id", "text", "token_ids", "n_tokens"]
    back = got.select("doc_id", "n_tokens", "token_ids", tokens.decode("token_ids", vocabulary).cast("string"))
    ids = library.encode_ordinary("two words")
    assert sorted((r[0] or 0, r[1], ids_of(r[2]), r[3]) for r in back.collect()) == [
        (0, 0, [], ""),
        (1, len(ids), ids, "two words"),
        (1, len(ids), ids, "two words"),
        (2, 0, [], ""),
    ]
    assert tokens.tokenise(docs.limit(0), vocabulary).count() == 0
    assert spark.range(1).select(tokens.decode(F.lit(None).cast("binary"), vocabulary)).first()[0] is None


def test_documents_keep_their_text(spark, sf0001, vocabulary):
    got = tokens.document_tokens(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    same = got.join(docs, "doc_id").where(F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    assert got.count() == same.count() == docs.count()


def test_ids_must_count_up(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for t, i in ((b"a", 0), (b"b", 2))))
    with pytest.raises(ValueError):
        byte_pairs.read_tokens(str(path))
