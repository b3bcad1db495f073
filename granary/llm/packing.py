"""Packing of tokenised documents into training sequences of a fixed length (best two fit).

Documents are dealt over the tasks by a hash, so each task has long and short
ones from all parts of the table.  It tokenises and packs them as it goes, so no
token leaves its task.  A sequence starts with the longest waiting piece and
takes the longest one that fits, again and again.  If room is left, its
smallest piece gives way to two waiting pieces that fill the gap better.
Where short pieces are enough to fill the gaps of the long ones, few sequences
per task stay short, whatever the order of the table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.bpe import vocabulary
from granary.llm.text_arrays import slices, text_list

# Tokens that wait in a task for a sequence; bounds its memory (4 bytes a token).
WAITING_TOKENS = 12_000_000


class Waiting:
    """Lengths of waiting pieces with their counts, kept as bit sets for fast searches."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = [0] * (capacity + 1)
        self.bits = 0  # bit n: a piece of length n waits
        self.mirror = 0  # bit (capacity - n): the same, backwards

    def add(self, length: int) -> None:
        self.count[length] += 1
        self.bits |= 1 << length
        self.mirror |= 1 << (self.capacity - length)

    def take(self, length: int) -> None:
        self.count[length] -= 1
        if not self.count[length]:
            self.bits &= ~(1 << length)
            self.mirror &= ~(1 << (self.capacity - length))

    def longest(self, limit: int) -> int:
        """The largest waiting length up to limit; 0 if there is none."""
        return max(0, (self.bits & ((2 << limit) - 1)).bit_length() - 1)

    def pair(self, over: int, limit: int) -> tuple[int, int] | None:
        """Two waiting pieces with the largest joint length above ``over`` and up to ``limit``."""
        for total in range(limit, max(over, 1), -1):
            both = self.bits & (self.mirror >> (self.capacity - total)) & ((2 << total) - 1)
            while both:
                a = both.bit_length() - 1
                if 2 * a != total or self.count[a] > 1:
                    return a, total - a
                both &= ~(1 << a)
        return None

    def fill(self) -> list[int]:
        """Take the pieces of one sequence."""
        chosen, gap = [], self.capacity
        while length := self.longest(gap):
            self.take(length)
            chosen.append(length)
            gap -= length
        while gap and chosen:
            smallest = min(chosen)
            better = self.pair(smallest, smallest + gap)
            if not better:
                break
            chosen.remove(smallest)
            for length in better:
                self.take(length)
            self.add(smallest)
            chosen += better
            gap += smallest - sum(better)
        return chosen


def pack_documents(
    docs: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``capacity`` tokens.

    A document's ids end with ``end_id``.  Only documents longer than a
    sequence are cut, into full pieces after a first one that takes the rest.

    Returns a row per piece: the id, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``sequence_id`` and ``offset`` (the piece's place there; a
    sequence has no gaps).  A null or empty text is a piece with the end id
    alone.  Repeated rows and null ids are packed like any others.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(vocabulary_path)
        waiting = Waiting(capacity)
        held: dict[int, list[tuple]] = defaultdict(list)
        tokens = 0
        sequence = (TaskContext.get().partitionId() << 33) - 1
        rows: list[tuple] = []

        def close(lengths: list[int]) -> None:
            nonlocal sequence, tokens
            sequence += 1
            offset = 0
            for length in lengths:
                rows.append((*held[length].pop(), sequence, offset))
                offset += length
            tokens -= offset

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        types = names = None
        for batch in batches:
            types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            names = ["id", "piece", "start", "length", "ids", "sequence_id", "offset"]
            keys, texts = batch.column(0).to_pylist(), text_list(batch.column(1))
            for a, b in slices(texts):
                ids, sizes = bpe.encode(texts[a:b])
                ends = np.cumsum(sizes)
                for key, end, size in zip(keys[a:b], ends.tolist(), sizes.tolist()):
                    own = np.append(ids[end - size : end], end_id).astype("<u4")
                    first = len(own) % capacity or capacity
                    cuts = [0, *range(first, len(own) + 1, capacity)]
                    for n, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                        length = stop - start
                        held[length].append((key, n, start, length, own[start:stop].tobytes()))
                        tokens += length
                        if length == capacity:
                            close([length])
                        else:
                            waiting.add(length)
                if tokens > WAITING_TOKENS:
                    while tokens > WAITING_TOKENS // 2:
                        close(waiting.fill())
                if rows:
                    yield flush()
        while waiting.bits:
            close(waiting.fill())
            if len(rows) > 10_000:
                yield flush()
        if rows:
            yield flush()

    rows_in = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The order within a task is mixed too, since only so many tokens can wait there.
    deal = F.xxhash64("id", "text")
    rows_in = rows_in.repartition(deal).sortWithinPartitions(F.xxhash64(deal))
    kind = rows_in.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
    return rows_in.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
