"""Byte-pair encoding of many words at a time, in padded matrices of token ids."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# How texts are cut into pieces before bytes are merged; no token crosses such a cut.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space after another character always begins a new piece, so texts may be cut there.
SAFE_CUT = regex.compile(r"(?<=\S)\s")
# White space beside a space. Texts without it are cut at every space.
WIDE_SPACE = r"[\pZ\t-\r\x{85}] | [\pZ\t-\r\x{85}]"

# Text handled at a time.
SLICE_BYTES = 8_000_000
PASSAGE_CHARS = 1_000_000
KNOWN_PIECES = 500_000
# Longer pieces are merged one by one instead of in a matrix with others.
MATRIX_BYTES = 128
NO_RANK = np.int32(2**31 - 1)
FREE = np.uint64(2**64 - 1)
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def read_tokens(path: str) -> tuple[bytes, ...]:
    """The tokens of a rank file, by id: each line holds a token in base64 and its id."""
    with open(path, "rb") as lines:
        ranked = sorted((int(number), base64.b64decode(token)) for token, number in map(bytes.split, lines))
    if [number for number, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ids do not count up from 0")
    return tuple(token for _, token in ranked)


class PairRanks:
    """A hash table from two neighbouring tokens to the token they merge into, whose id is
    also the rank of the merge."""

    def __init__(self, tokens: tuple[bytes, ...]) -> None:
        ids = {token: i for i, token in enumerate(tokens)}
        pairs = {}
        for i, token in enumerate(tokens):
            for cut in range(1, len(token)):
                left, right = ids.get(token[:cut]), ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        bits = max(8, (4 * len(pairs)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), np.uint64((1 << bits) - 1)
        self.keys, self.ranks = np.full(1 << bits, FREE), np.full(1 << bits, NO_RANK)
        keys, ranks = np.fromiter(pairs, np.uint64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = keys * SPREAD >> self.shift
        while keys.size:
            free = np.flatnonzero(self.keys[slots] == FREE)
            taken, first = np.unique(slots[free], return_index=True)
            self.keys[taken], self.ranks[taken] = keys[free[first]], ranks[free[first]]
            left = self.keys[slots] != keys
            keys, ranks, slots = keys[left], ranks[left], slots[left] + np.uint64(1) & self.last

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NO_RANK`` for those that never merge."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slots = keys * SPREAD >> self.shift
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], NO_RANK)
        other = np.nonzero((found != keys) & (found != FREE))
        keys, slots = keys[other], slots[other]
        while keys.size:
            slots = slots + np.uint64(1) & self.last
            found = self.keys[slots]
            out[other] = np.where(found == keys, self.ranks[slots], NO_RANK)
            going = (found != keys) & (found != FREE)
            other, keys, slots = tuple(axis[going] for axis in other), keys[going], slots[going]
        return out


def _joined(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """Binary values joined one after the other, so many at a time as ``counts`` says."""
    ends = np.concatenate(([0], np.cumsum(counts)))
    if not len(values):
        return pa.array([b""] * len(counts), pa.binary())
    starts = np.frombuffer(values.buffers()[1], np.int32)[values.offset + ends]
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(starts), values.buffers()[2]])


class BytePairs:
    """Encodes texts by the ranks of ``tokens``, and decodes ids. Ids are kept as little-endian
    unsigned 32-bit integers. Every different word of a batch is encoded once."""

    def __init__(self, tokens: tuple[bytes, ...]) -> None:
        self.tokens, self.pairs = pa.array(tokens, pa.binary()), PairRanks(tokens)
        self.pad = len(tokens)
        single = {token[0]: i for i, token in enumerate(tokens) if len(token) == 1}
        self.of_byte = np.array([single[b] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as binary; none for NULL."""
        texts = texts.fill_null("")
        slices = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(texts)]
        return pa.concat_arrays([self._encode(texts[start:end]) for start, end in zip(cuts, cuts[1:])])

    def _encode(self, texts: pa.Array) -> pa.Array:
        wide = pc.match_substring_regex(texts, WIDE_SPACE).to_numpy(zero_copy_only=False)
        order = np.argsort(wide, kind="stable")
        done = [self._encode_words(texts.filter(pa.array(~wide))), self._encode_any(texts.filter(pa.array(wide)))]
        return pa.concat_arrays(done).take(pa.array(np.argsort(order)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each row of ids; NULL stays NULL."""
        filled = ids.fill_null(b"")
        numbers = np.frombuffer(b"".join(filled.to_pylist()), "<u4")
        texts = _joined(self.tokens.take(pa.array(numbers)), pc.binary_length(filled).to_numpy() // 4)
        return pc.if_else(ids.is_null(), None, texts) if ids.null_count else texts

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        """Texts in which every space begins a new piece."""
        split = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(split).to_numpy()
        follows = np.ones(counts.sum(), bool)
        follows[np.cumsum(counts) - counts] = False
        words = pc.binary_join_element_wise(pc.if_else(pa.array(follows), " ", ""), split.flatten(), "").dictionary_encode()
        # Words after a space can be cut into pieces in one go; those that begin a text cannot.
        after = pc.starts_with(words.dictionary, " ")
        spaced, first = words.dictionary.filter(after), words.dictionary.filter(pc.invert(after)).to_pylist()
        pieces = SPLIT.findall("".join(spaced.to_pylist()))
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        word = np.searchsorted(np.cumsum(pc.utf8_length(spaced).to_numpy()), ends)
        cut = [SPLIT.findall(text) for text in first]
        ids = self._ids(pieces + [piece for own in cut for piece in own])
        ids = _joined(ids, np.concatenate((np.bincount(word, minlength=len(spaced)), [len(own) for own in cut])).astype(np.int64))
        place = np.argsort(np.argsort(~after.to_numpy(zero_copy_only=False), kind="stable"))
        return _joined(ids.take(pa.array(place[words.indices.to_numpy()])), counts)

    def _encode_any(self, texts: pa.Array) -> pa.Array:
        """Any texts, cut into pieces a few passages at a time."""
        done, owners = [pa.array([], pa.binary())], []
        for group in _passages(texts.to_pylist()):
            cut = [SPLIT.findall(passage) for _, passage in group]
            ids = self._ids([piece for own in cut for piece in own])
            done.append(_joined(ids, np.fromiter(map(len, cut), np.int64, len(cut))))
            owners += [i for i, _ in group]
        return _joined(pa.concat_arrays(done), np.bincount(np.array(owners, np.int64), minlength=len(texts)))

    def _ids(self, pieces: list[str]) -> pa.Array:
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        self.known.update(self._encode_pieces(list(set(pieces).difference(self.known))))
        return pa.array(list(map(self.known.__getitem__, pieces)), pa.binary())

    def _encode_pieces(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """Pieces of up to 4, 8, 16 ... bytes share a matrix, padded to the longest."""
        raw = [piece.encode() for piece in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        most = 4
        while most <= MATRIX_BYTES:
            bucket = np.flatnonzero((sizes <= most) & (sizes > (most // 2 if most > 4 else 0)))
            if bucket.size:
                own = bucket.tolist()
                filled = np.arange(sizes[bucket].max()) < sizes[bucket, None]
                ids = np.full(filled.shape, self.pad, np.int32)
                ids[filled] = self.of_byte[np.frombuffer(b"".join([raw[i] for i in own]), np.uint8)]
                ids = self._merge(ids)
                filled = ids != self.pad
                packed, ends = ids[filled].astype("<u4").tobytes(), (4 * filled.sum(axis=1).cumsum()).tolist()
                yield from zip([pieces[i] for i in own], [packed[start:end] for start, end in zip([0, *ends], ends)])
            most *= 2
        for i in np.flatnonzero(sizes > MATRIX_BYTES):
            yield pieces[i], self._merge_long(self.of_byte[np.frombuffer(raw[i], np.uint8)]).astype("<u4").tobytes()

    def _merge(self, ids: np.ndarray) -> np.ndarray:
        """Merge, in each row, the leftmost pair of the least rank, until none is left. A round
        takes one column out of every open row; finished rows leave the matrix."""
        out, rows = np.full_like(ids, self.pad), np.arange(len(ids))
        ranks = self.pairs.of(ids[:, :-1], ids[:, 1:])
        while True:
            if ids.shape[1] < 2:
                out[rows, : ids.shape[1]] = ids
                return out
            at = ranks.argmin(axis=1)
            least = np.take_along_axis(ranks, at[:, None], 1)[:, 0]
            going = least != NO_RANK
            out[rows[~going], : ids.shape[1]] = ids[~going]
            rows, ids, ranks, at, least = rows[going], ids[going], ranks[going], at[going], least[going]
            if not rows.size:
                return out
            each, width = np.arange(len(rows)), ids.shape[1]
            ids[each, at] = least
            ids = ids[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
            before, after = at > 0, at < width - 2
            ranks[each[before], at[before] - 1] = self.pairs.of(ids[each[before], at[before] - 1], least[before])
            ranks[each[after], at[after]] = self.pairs.of(least[after], ids[each[after], at[after] + 1])

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """The same for one long piece. All pairs of the least rank merge in one round, which gives
        the same as one after the other unless a merge makes a pair of a lower rank; then only
        the leftmost merges."""
        ranks = self.pairs.of(ids[:-1], ids[1:])
        while len(ids) > 1 and (least := ranks.min()) != NO_RANK:
            at = np.flatnonzero(ranks == least)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            merged, kept = self._merged(ids, at, least)
            place = np.searchsorted(kept, at)
            follows = at[at + 2 < len(ids)]
            made = [
                self.pairs.of(merged[place[place > 0] - 1], merged[place[place > 0]]),
                self.pairs.of(np.full(len(follows), least), ids[follows + 2]),
            ]
            if min((m.min() for m in made if m.size), default=NO_RANK) < least:
                at = at[:1]
                merged, kept = self._merged(ids, at, least)
                place = np.searchsorted(kept, at)
            # A pair keeps its rank unless one of its tokens is new.
            ranks = ranks[kept[:-1]]
            for new in (place[place > 0] - 1, place[place < len(merged) - 1]):
                ranks[new] = self.pairs.of(merged[new], merged[new + 1])
            ids = merged
        return ids

    @staticmethod
    def _merged(ids: np.ndarray, at: np.ndarray, token: int) -> tuple[np.ndarray, np.ndarray]:
        """``ids`` after merging the pairs at ``at``, and the places that are left."""
        stays = np.ones(len(ids), bool)
        stays[at + 1] = False
        ids = ids.copy()
        ids[at] = token
        return ids[stays], np.flatnonzero(stays)


def _passages(texts: list[str]) -> Iterator[list[tuple[int, str]]]:
    """Groups of (text number, passage) of about a million characters; a long text is cut where
    pieces end anyway."""
    group, chars = [], 0
    for i, text in enumerate(texts):
        start = 0
        while start < len(text):
            cut = SAFE_CUT.search(text, start + PASSAGE_CHARS)
            end = cut.start() if cut else len(text)
            group.append((i, text[start:end]))
            chars, start = chars + end - start, end
            if chars >= PASSAGE_CHARS:
                yield group
                group, chars = [], 0
    if group:
        yield group


@lru_cache(2)
def byte_pairs(tokens: tuple[bytes, ...]) -> BytePairs:
    """The encoder of a vocabulary, made once in a process."""
    return BytePairs(tokens)
