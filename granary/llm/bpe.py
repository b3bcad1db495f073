"""Byte-level byte-pair encoding on numpy arrays.

Texts are cut into pre-tokens by array operations.  All pre-tokens that are
not yet known are held as one ragged array of symbols and merged in step: in
each round every pre-token applies its own lowest-ranked pair, everywhere it
occurs.  This gives the same ids as merging one pair at a time, because a pair
made by a merge always has a higher rank than the merge itself.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np

from granary.llm.text_arrays import BREAK, LETTER, OTHER, SPACE, Chars, cut_long, gather, slices

# Bytes of pre-tokens and ids that a Python worker remembers before it starts afresh (an entry itself counts 100).
REMEMBERED = 60_000_000
NO_RANK = np.iinfo(np.int64).max


def pretoken_starts(chars: Chars) -> np.ndarray:
    """Where the pre-tokens start.

    A pre-token is a run of letters, of numbers or of other signs, each with
    one blank before it if there is one; an English contraction ('s 't 're
    've 'm 'll 'd); or white space, of which the last character before a word
    stands apart.
    """
    c, kind = chars.points, chars.classes
    n = len(c)
    start = np.ones(n, bool)
    start[1:] = kind[1:] != kind[:-1]
    last_space = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & (kind[1:] != BREAK))
    start[last_space] = True
    start[last_space[c[last_space] == 32] + 1] = False

    at = np.flatnonzero((c[:-1] == ord("'")) & start[:-1] & (kind[:-1] == OTHER) & (kind[1:] == LETTER))
    first, second = c[at + 1], np.append(c, 0)[at + 2]
    one = np.isin(first, [ord(x) for x in "stmd"])
    two = ((first == ord("r")) & (second == ord("e"))) | ((first == ord("v")) & (second == ord("e"))) | ((first == ord("l")) & (second == ord("l")))
    start[at[one | two] + 1] = False
    after = np.concatenate([at[one] + 2, at[two] + 3])
    start[after[kind[after] == LETTER]] = True
    return np.flatnonzero(start)


class ByteBpe:
    """A byte-level BPE vocabulary (the ``tokenizers`` JSON format) with a memory of encoded pre-tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        # The format writes each byte as a printable character: printable Latin-1 as itself, the others from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        letter = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.of_byte = np.array([vocab[letter[b]] for b in range(256)], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.pool = np.empty(0, np.int32)
        self.used = self.known_size = 0
        self.at = np.empty(0, np.int64)
        self.size = np.empty(0, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        i = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[i] == key, self.ranks[i], NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each (not empty) byte string: all ids joined, and their number per string."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), size)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            rank = np.full(len(symbols), NO_RANK)
            same = np.flatnonzero(owner[:-1] == owner[1:])
            rank[same] = self._rank(symbols[same], symbols[same + 1])
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            over = lowest == NO_RANK
            if over.any():
                done.append((owner[over], symbols[over]))
                owner, symbols, rank, lowest = owner[~over], symbols[~over], rank[~over], lowest[~over]
            hit = np.flatnonzero(rank == lowest)
            if not len(hit):
                continue
            # Pairs that overlap (aaa): take every second one from the start of their run.
            run = np.append(True, np.diff(hit) != 1)
            nth = np.arange(len(hit)) - np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
            hit = hit[nth % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            stays = np.ones(len(symbols), bool)
            stays[hit + 1] = False
            owner, symbols = owner[stays], symbols[stays]
        if not done:
            return np.empty(0, np.int64), size
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return symbols[order], np.bincount(owner, minlength=len(words))

    def _look_up(self, words: list[bytes]) -> np.ndarray:
        """The place of each pre-token in the memory; new ones are encoded together."""
        if self.known_size > REMEMBERED:
            self._forget()
        new = [w for w in words if w not in self.known]
        if new:
            ids, sizes = self.merge(new)
            if self.used + len(ids) > len(self.pool):
                self.pool = np.concatenate([self.pool[: self.used], np.empty(self.used + 2 * len(ids), np.int32)])
            self.pool[self.used : self.used + len(ids)] = ids
            self.at = np.concatenate([self.at, self.used + np.cumsum(sizes) - sizes])
            self.size = np.concatenate([self.size, sizes])
            self.used += len(ids)
            self.known_size += sum(map(len, new)) + 4 * len(ids) + 100 * len(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _encode_plain(self, texts: list[str], with_ids: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids and number of ids of texts without special strings."""
        chars = Chars(texts)
        starts = pretoken_starts(chars)
        coded = chars.tokens(starts).dictionary_encode()
        place = self._look_up(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        real = chars.classes[starts] != BREAK
        owner = np.searchsorted(chars.breaks, starts[real])
        place = place[real]
        sizes = self.size[place]
        counts = np.bincount(owner, weights=sizes, minlength=len(texts)).astype(np.int64)
        return (gather(self.pool, self.at[place], sizes) if with_ids else np.empty(0, np.int32)), counts

    def encode(self, texts: list[str], with_ids: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts joined (int32), and the number of ids of each text.

        Special strings inside a text become their own id, as the ``tokenizers``
        library does by default.  ``with_ids=False`` only counts.
        """
        parts: list[str] = []
        owner: list[int] = []
        special: dict[int, int] = {}  # part number -> id
        for i, text in enumerate(texts):
            pieces = [text]
            for mark, mark_id in self.special.items():
                if mark in text:
                    cut = []
                    for p in pieces:
                        if isinstance(p, int):
                            cut.append(p)
                            continue
                        for k, x in enumerate(p.split(mark)):
                            cut += [mark_id, x] if k else [x]
                    pieces = cut
            for p in pieces:
                if isinstance(p, int):
                    special[len(parts)] = p
                    parts.append("")
                    owner.append(i)
                else:
                    cuts = cut_long(p)
                    parts += cuts
                    owner += [i] * len(cuts)
        ids, sizes = [], []
        for a, b in slices(parts):
            x, n = self._encode_plain(parts[a:b], with_ids)
            ids.append(x)
            sizes.append(n)
        joined = np.concatenate(ids) if ids else np.empty(0, np.int32)
        size = np.concatenate(sizes) if sizes else np.empty(0, np.int64)
        if special:
            at = np.fromiter(special, np.int64, len(special))
            if with_ids:
                joined = np.insert(joined, (np.cumsum(size) - size)[at], list(special.values()))
            size[at] = 1
        return joined, np.bincount(owner, weights=size, minlength=len(texts)).astype(np.int64)


@cache
def vocabulary(path: str) -> ByteBpe:
    """The vocabulary of a file, read once per Python worker."""
    return ByteBpe(path)
