"""Byte-pair encoding of many words at once with numpy.

Texts are laid end to end as one array of characters, and array operations find where the
tokenizer's pre-tokens start. Each distinct pre-token is encoded once and remembered. Those not
met before are laid end to end in one ragged array, and merged in rounds: every round applies, in
each sequence, all occurrences of that sequence's lowest-ranked pair. A pair made by a merge always
ranks after it, so the rounds give the same symbols as merging one pair at a time.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Kinds of characters. Byte-level BPE tokenizers split a text by the pattern
# '(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
OTHER, SPACE, LETTER, NUMBER = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
NO_PAIR = np.int32(2**31 - 1)
REMEMBERED = 600_000  # pre-tokens a worker keeps; the memory is emptied when it is full
LONG_WORD = 64  # bytes; longer pre-tokens hardly come again and are not remembered
GROUP_BYTES = 8_000_000
LONG_PRE_TOKEN = 4_096  # bytes; the tokenizer's own heap is faster on one long sequence


@cache
def character_kinds() -> np.ndarray:
    """The kind of each Unicode character."""
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    kinds = np.full(len(every), OTHER, dtype=np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start() : found.end()] = kind
    return kinds


def pre_token_starts(chars: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Whether a pre-token starts at each character of texts laid end to end. ``begins`` tells
    which characters are the first of a text; no pre-token crosses them."""
    kinds = character_kinds()[chars]
    space = kinds == SPACE
    starts = begins.copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    before_word = space[:-1] & ~space[1:] & ~begins[1:]
    starts[:-1] |= before_word  # the last of several spaces stands apart from them
    starts[1:] &= ~(before_word & (chars[:-1] == ord(" ")))  # and a plain one belongs to the word
    quotes = np.flatnonzero(starts & (chars == ord("'")))
    for letters in CONTRACTIONS:
        found = quotes[quotes + len(letters) < len(chars)]
        for i, letter in enumerate(letters, 1):
            found = found[(chars[found + i] == ord(letter)) & ~begins[found + i]]
        starts[found + 1] = False
        after = found + len(letters) + 1
        starts[after[after < len(chars)]] = True
    return starts


def _byte_symbols() -> list[str]:
    """The printable character by which vocabulary files write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


@cache
def shared_encoder(spec: str) -> BytePairEncoder:
    """One encoder per process, so that tasks of a worker share what it remembers."""
    return BytePairEncoder(spec)


class BytePairEncoder:
    """Ids of texts under a byte-level BPE ``tokenizers`` file, given as its JSON text."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        pre = parsed["pre_tokenizer"] or {}
        if parsed["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space"):
            raise ValueError("a byte-level BPE tokenizer without a prefix space is needed")
        vocab = parsed["model"]["vocab"]
        self.spec = spec
        self.of_byte = np.array([vocab[s] for s in _byte_symbols()], dtype=np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.size = 1 + max(*vocab.values(), *(t["id"] for t in parsed["added_tokens"]))
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int32)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.known: dict[bytes, bytes] = {}
        self.library = None

    def __reduce__(self) -> tuple:
        return shared_encoder, (self.spec,)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)

    def merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each sequence to its end. ``owner`` gives the sequence of each symbol, in
        ascending order; the result has the surviving symbols and their owners, likewise."""
        symbols, ended = symbols.copy(), []
        rank = np.full(len(symbols), NO_PAIR, dtype=np.int32)
        rank[:-1] = np.where(owner[1:] == owner[:-1], self._rank(symbols[:-1], symbols[1:]), NO_PAIR)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(owner)]))
            live = lowest != NO_PAIR
            if not live.all():
                ended.append((symbols[~live], owner[~live]))
                symbols, owner, rank, lowest = symbols[live], owner[live], rank[live], lowest[live]
            at = np.flatnonzero(rank == lowest)
            if not len(at):
                break
            follows = np.r_[False, np.diff(at) == 1]
            if follows.any():  # in "aaa" the two pairs overlap: every second one counts, from the left
                first = np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - first) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            inner = changed < len(symbols) - 1
            rank[changed[~inner]] = NO_PAIR
            changed = changed[inner]
            rank[changed] = np.where(
                owner[changed] == owner[changed + 1], self._rank(symbols[changed], symbols[changed + 1]), NO_PAIR
            )
        if not ended:
            return symbols, owner
        symbols, owner = (np.concatenate(x) for x in zip(*ended))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def _long(self, pre_token: bytes) -> bytes:
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(self.spec)
        ids = self.library.encode(pre_token.decode(), add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def _merged(self, words: list[bytes]) -> list[bytes]:
        """Ids of each pre-token as little-endian unsigned 32-bit numbers."""
        short = [w if len(w) <= LONG_PRE_TOKEN else b"" for w in words]
        lengths = np.fromiter(map(len, short), np.int64, len(short))
        flat = self.of_byte[np.frombuffer(b"".join(short), dtype=np.uint8)]
        symbols, owner = self.merge(flat, np.repeat(np.arange(len(lengths), dtype=np.int32), lengths))
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(lengths)))).tolist()
        raw = symbols.astype("<u4").tobytes()
        return [raw[a:b] if s else self._long(w) for w, s, a, b in zip(words, short, [0, *ends], ends)]

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """Ids of each of some distinct pre-tokens."""
        ids = list(map(self.known.get, words))
        new = [i for i, x in enumerate(ids) if x is None]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
        for i, found in zip(new, self._merged([words[i] for i in new])):
            ids[i] = found
            if len(words[i]) < LONG_WORD:
                self.known[words[i]] = found
        return ids

    def _specials(self, texts: list[str], at: np.ndarray) -> list[tuple[int, int]]:
        """Where special strings begin and end in the texts, which begin at ``at``."""
        return [
            (start + found.start(), start + found.end())
            for text, start in zip(texts, at.tolist())
            if any(s in text for s in self.special)
            for found in self.special_pattern.finditer(text)
        ]

    def _group(self, group: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Ids of the distinct pre-tokens, the number of each pre-token met, and where texts start."""
        texts = group.to_pylist()
        joined = "".join(texts)
        chars, data = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4"), joined.encode()
        at = np.cumsum([0, *map(len, texts)])
        begins = np.zeros(len(chars) + 1, dtype=bool)
        begins[at] = True
        specials = self._specials(texts, at)
        for edges in specials:
            begins[list(edges)] = True
        starts = pre_token_starts(chars, begins[:-1])
        for a, b in specials:
            starts[a + 1 : b] = False
        places = np.flatnonzero(starts)
        firsts = np.searchsorted(places, at)
        special = np.searchsorted(places, [a for a, _ in specials])
        if len(data) > len(chars):  # from characters to bytes, of which -128 to -65 continue a character
            in_data = np.zeros(len(data), dtype=bool)
            in_data[np.frombuffer(data, dtype=np.int8) >= -64] = starts
            places = np.flatnonzero(in_data)
        offsets = np.append(places, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        words = words.dictionary_encode()
        ids, codes = self._ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()), words.indices.to_numpy()
        for (a, b), i in zip(specials, special.tolist()):
            ids[codes[i]] = np.array([self.special[joined[a:b]]], dtype="<u4").tobytes()
        return ids, codes, firsts

    def _groups(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Texts in groups of about ``GROUP_BYTES``, or of one text, which bounds the memory."""
        texts = texts.cast(pa.string()).fill_null("")
        size = np.cumsum(pc.binary_length(texts).to_numpy()) // GROUP_BYTES
        edges = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield texts.slice(a, b - a)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        for group in self._groups(texts):
            ids, codes, firsts = self._group(group)
            lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            flat, begins = np.frombuffer(b"".join(ids), dtype="<u4"), np.cumsum(lengths) - lengths
            taken = lengths[codes]
            ends = np.cumsum(np.append(0, taken))
            flat = flat[np.repeat(begins[codes] - ends[:-1], taken) + np.arange(ends[-1])]
            yield from np.split(flat, ends[firsts[1:-1]])

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        counts = [np.zeros(0, dtype=np.int64)]
        for group in self._groups(texts):
            ids, codes, firsts = self._group(group)
            lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            counts.append(np.diff(np.cumsum(np.append(0, lengths[codes]))[firsts]))
        return np.concatenate(counts)
