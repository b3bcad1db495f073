"""Texts of an Arrow batch as numpy arrays of code points, and ragged-array helpers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

# Characters that are turned into arrays at once; bounds the memory of a task.
CHARS_AT_ONCE = 1_000_000

# White space after a word, or the end of a run of ASCII letters or digits before another sign.
WORD_END = re.compile(r"(?<=\S)\s|(?<=[A-Za-z])(?=[!-@\[-`{-~])|(?<=[0-9])(?=[!-/:-~])")

SPACE, LETTER, NUMBER, OTHER, BREAK = 0, 1, 2, 3, 4


@cache
def char_classes() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    import unicodedata

    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    # Unicode's White_Space property.
    table[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return table


def slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about CHARS_AT_ONCE characters each; one longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHARS_AT_ONCE:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def cut_long(text: str, where: re.Pattern = WORD_END) -> list[str]:
    """A very long text in parts that end where a pattern starts: by default with a word or a number, none of which is cut."""
    parts, start = [], 0
    while len(text) - start > CHARS_AT_ONCE:
        found = where.search(text, start + CHARS_AT_ONCE)
        if not found:
            break
        parts.append(text[start : found.start()])
        start = found.start()
    return [*parts, text[start:]]


class Chars:
    """Joined texts as code points, with a break character after each text."""

    def __init__(self, texts: list[str]):
        joined = "\0".join([*texts, ""])
        self.points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self.utf8 = joined.encode("utf-8")
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.breaks = np.cumsum(lengths + 1) - 1
        self.classes = char_classes()[self.points]
        self.classes[self.breaks] = BREAK

    def tokens(self, starts: np.ndarray) -> pa.LargeBinaryArray:
        """The UTF-8 bytes from each start (ascending, the first is 0) to the next, without copying them."""
        if len(self.utf8) == len(self.points):
            offsets = np.append(starts, len(self.utf8))
        else:
            p = self.points
            width = 1 + (p >= 0x80).astype(np.int64) + (p >= 0x800) + (p >= 0x10000)
            offsets = np.append((np.cumsum(width) - width)[starts], len(self.utf8))
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.utf8)]
        )


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ragged rows values[start : start + length], one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def text_list(column: pa.Array) -> list[str]:
    """A string column as Python strings; null becomes the empty text."""
    return [x or "" for x in column.to_pylist()]
