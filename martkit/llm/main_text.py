"""Extract the main text of web pages with a recurrent labeller of text blocks.

A bidirectional LSTM reads the blocks of a page in order. Each block is a vector of the hashed
names on its path and of its hashed words. The network labels every block from what stands
before and after it in the whole page.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm import training_pages
from martkit.llm.page_blocks import blocks
from martkit.llm.storage import table

PATH_SIZE, WORD_SIZE, HIDDEN = 384, 32, 16
INPUT = PATH_SIZE + WORD_SIZE + 3
TRAINING_PAGES, EPOCHS, BATCH, RATE = 2000, 4, 48, 0.01
# Pages are labelled together while their blocks, padded to the longest page, are at most so many.
MOST_BLOCKS = 4096

Weights = dict[str, np.ndarray]


@lru_cache(maxsize=50_000)
def _bucket(name: str, size: int) -> int:
    return zlib.crc32(name.encode()) % size


def block_vectors(page: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    out = np.zeros((len(page), INPUT), np.float32)
    for row, (path, text) in zip(out, page):
        for name in path:
            # Names that share one place, such as <button> and <ul>, differ in the other.
            row[_bucket(name, PATH_SIZE)] = row[_bucket(name[::-1], PATH_SIZE)] = 1
        words = text.encode().split()
        counts = np.bincount([zlib.crc32(w) % WORD_SIZE for w in words], minlength=WORD_SIZE)
        row[PATH_SIZE:-3] = counts / np.sqrt(counts @ counts)
        row[-3:] = np.log1p(len(words)) / 4, text[-1] in ".!?", 1
    return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one array by place and page, and where it holds blocks."""
    longest = max(len(p) for p in pages)
    x = np.zeros((longest, len(pages), INPUT), np.float32)
    for i, p in enumerate(pages):
        x[: len(p), i] = p
    return x, np.arange(longest)[:, None] < [len(p) for p in pages]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, mask: np.ndarray, w: Weights, side: str) -> tuple[np.ndarray, list]:
    """Run one LSTM over the places; it keeps its state where a page has no block."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    gates_in, states, trace = x @ w[side + "x"], [], []
    for t in range(len(x)):
        z = gates_in[t] + h @ w[side + "h"]
        i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        g, m = np.tanh(z[:, 3 * HIDDEN :]), mask[t][:, None]
        c_new = f * c + i * g
        tanh_c = np.tanh(c_new)
        trace.append((h, c, i, f, o, g, tanh_c, m))
        h, c = np.where(m, o * tanh_c, h), np.where(m, c_new, c)
        states.append(h)
    return np.stack(states), trace


def _learn(x: np.ndarray, trace: list, slopes: np.ndarray, w: Weights, side: str) -> Weights:
    """Slopes of one LSTM's weights, from those of its states, last place first."""
    dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
    dz_all, d_hidden = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(w[side + "h"])
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, tanh_c, m = trace[t]
        dh = dh + slopes[t]
        inner = dc + dh * o * (1 - tanh_c**2)
        dz = np.hstack([inner * g * i * (1 - i), inner * c * f * (1 - f), dh * tanh_c * o * (1 - o), inner * i * (1 - g**2)]) * m
        dz_all[t] = dz
        d_hidden += h.T @ dz
        dh, dc = dz @ w[side + "h"].T + dh * ~m, np.where(m, inner * f, dc)
    return {side + "x": np.tensordot(x, dz_all, ([0, 1], [0, 1])), side + "h": d_hidden}


def _values(x: np.ndarray, mask: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray, list, list]:
    forth, trace = _read(x, mask, w, "f")
    back, back_trace = _read(x[::-1], mask[::-1], w, "b")
    states = np.concatenate((forth, back[::-1], x), 2)
    return states @ w["out"], states, trace, back_trace


def fit(pages: list[np.ndarray], labels: list[np.ndarray], seed: int = 1) -> Weights:
    """Train by back-propagation through whole pages, with Adam."""
    r = np.random.default_rng(seed)
    w = {s + "x": r.normal(0, 0.1, (INPUT, 4 * HIDDEN)) for s in "fb"} | {s + "h": r.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)) for s in "fb"}
    w = {k: v.astype(np.float32) for k, v in (w | {"out": np.zeros(2 * HIDDEN + INPUT)}).items()}
    mean, square, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    for _ in range(EPOCHS):
        # Pages of similar length share a batch; batches come in random order.
        order = np.argsort([len(p) for p in pages] + r.random(len(pages)), kind="stable")
        for at in r.permutation(np.arange(0, len(pages), BATCH)):
            step, own = step + 1, order[at : at + BATCH]
            x, mask = _padded([pages[i] for i in own])
            want = np.zeros(mask.shape, np.float32)
            for k, i in enumerate(own):
                want[: len(labels[i]), k] = labels[i]
            values, states, trace, back_trace = _values(x, mask, w)
            slope = (_sigmoid(values) - want) * mask / mask.sum()
            by_state = slope[:, :, None] * w["out"][: 2 * HIDDEN]
            slopes = _learn(x, trace, by_state[:, :, :HIDDEN], w, "f") | {"out": np.tensordot(slope, states, 2)}
            slopes |= _learn(x[::-1], back_trace, by_state[::-1, :, HIDDEN:], w, "b")
            for k, d in slopes.items():
                mean[k], square[k] = 0.9 * mean[k] + 0.1 * d, 0.99 * square[k] + 0.01 * d**2
                w[k] -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return w


@lru_cache(maxsize=1)
def trained(seed: int = 1) -> Weights:
    """The labeller, trained on made-up pages; the same seed gives the same weights."""
    r = np.random.default_rng(seed)
    made = [training_pages.page(r) for _ in range(TRAINING_PAGES)]
    return fit([block_vectors(blocks(page)) for page, _ in made], [np.array(labels, np.float32) for _, labels in made])


def label_pages(pages: list[np.ndarray], w: Weights) -> list[np.ndarray]:
    """For each page, which of its blocks are main text."""
    out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
    while order:
        size = max(1, min(len(order), MOST_BLOCKS // len(pages[order[-1]])))
        own, order = order[-size:], order[:-size]
        values = _values(*_padded([pages[i] for i in own]), w)[0]
        for k, i in enumerate(own):
            out[i] = values[: len(pages[i]), k] > 0
    return out


def extract_main_text(pages: DataFrame, w: Weights | None = None) -> DataFrame:
    """Return ``pages`` with ``main_text`` (string), the main text of column ``html``, replacing a
    column of that name: its blocks joined by line breaks. Menus, headers, footers, sidebars,
    notices, adverts, controls, scripts and comments are left out. A page that is NULL, empty or
    without main text gives an empty string. Pages of any length are read whole."""
    w = trained() if w is None else w

    @F.arrow_udf("string")
    def main_text(column: pa.Array) -> pa.Array:
        out: list[str] = []
        for at in range(0, len(column), 256):
            found = [blocks(page) for page in column[at : at + 256].to_pylist()]
            labels = label_pages([block_vectors(page) for page in found], w)
            out += ["\n".join(text for (_, text), keep in zip(page, own) if keep) for page, own in zip(found, labels)]
        return pa.array(out, pa.string())

    return pages.withColumn("main_text", main_text("html"))


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
