"""Turn texts into token ids of a byte-level BPE vocabulary, and back."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.byte_pairs import byte_pairs, read_tokens
from martkit.llm.storage import table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def encode(text: Column | str, tokens: tuple[bytes, ...]) -> Column:
    """The token ids of a text as binary: little-endian unsigned 32-bit integers, the form in
    which training jobs map token files into memory. A NULL or empty text has none. Strings
    of special tokens are ordinary text."""

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return byte_pairs(tokens).encode(texts)

    return ids(text)


def decode(ids: Column | str, tokens: tuple[bytes, ...]) -> Column:
    """The bytes of binary token ids as ``encode`` gives them; NULL stays NULL. They need not be
    valid UTF-8, as a token may end inside a character."""

    @F.arrow_udf("binary")
    def texts(ids: pa.Array) -> pa.Array:
        return byte_pairs(tokens).decode(ids)

    return texts(ids)


def tokenise(docs: DataFrame, tokens: tuple[bytes, ...], text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (see ``encode``) and ``n_tokens``; columns of those names are
    replaced. Repeated rows and all other columns stay; an empty table gives an empty result.
    The vocabulary goes to every task; it holds under a megabyte."""
    return docs.withColumn("token_ids", encode(text, tokens)).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")
    )


def document_tokens(spark, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they give back.
    ``vocabulary`` is a rank file; by default one in the folder that TOKENIZER_DIR names."""
    tokens = read_tokens(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    coded = tokenise(table(spark, folder, "documents").select("doc_id", "text"), tokens)
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decode("token_ids", tokens), 256).alias("decoded_sha256"),
    )
