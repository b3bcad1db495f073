"""Benchmark questions in documents, also with other numbers, names or units in them.

Texts become templates: numbers, names and units are replaced by a placeholder
of their type.  Windows of template words of documents and benchmark are joined
by hash.  A question counts as found if nearly all its windows stand close
together in a document, and each of its values is replaced by the same value
wherever it stands.  A second template keeps names as they are, so that copies
in other case are found too.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.text_arrays import BREAK, LETTER, NUMBER, Chars, slices, text_list
from granary.session import stage_table

WINDOW_WORDS = 5
# Size of the bit map that tells which windows may be the benchmark's: fixed, whatever the benchmark's size.
MAP_BITS = 1 << 23
NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = 1, 2, 3
# A longer run of capitalised words is a heading: each of its words is a slot of its own.
NAME_WORDS = 4
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons tonnes ounce ounces pound pounds lb "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros usd eur gbp percent degrees celsius fahrenheit kelvin watt watts volt volts joule joules mph".split()
)


# Words that are no names, even with a capital.
ORDINARY = frozenset(
    "a about after again all also although an and another any are as at be because been before both but by can could did do does during each either every few "
    "find first for from given had has have he her here his how however i if in into is it its last let many more most much my neither next no not now of on "
    "once one only or other our out over same she should since so some such than that the their them then there these they this those though through to "
    "together two under until up use was we were what when where whether which while who whom whose why with without would write you your".split()
)


def template_windows(texts: list[str], wanted: np.ndarray | None = None) -> Iterator[tuple[bool, tuple[np.ndarray, ...]]]:
    """For either template, its windows: their text, place there (in template words), hash, and per word the value in its slot (0: no slot).

    In the second template (True) each run of words that look like a name is one
    slot, wherever it stands in its sentence; in the first, names are words like
    others and their case does not matter.  Only windows that ``wanted`` may
    hold are returned.
    """
    chars = Chars(texts)
    points, kind = chars.points, chars.classes.copy()
    inside = np.isin(points[1:-1], [ord("."), ord(",")]) & (kind[:-2] == NUMBER) & (kind[2:] == NUMBER)
    kind[1:-1][inside] = NUMBER  # 1,000.5 is one number
    starts = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]))
    coded = chars.tokens(starts).dictionary_encode()
    values, slots = [], []
    for word in coded.dictionary.to_pylist():
        text = word.decode()
        low = text.lower()
        values.append(xxhash.xxh64_intdigest(low) | 1)
        name = len(text) > 1 and text[0].isupper() and text[1:].islower() and low not in ORDINARY
        slots.append(NUMBER_SLOT if text[0].isnumeric() else UNIT_SLOT if low in UNITS else NAME_SLOT if name else 0)
    word = np.flatnonzero((kind[starts] == LETTER) | (kind[starts] == NUMBER))
    place, at = coded.indices.to_numpy()[word], starts[word]
    value, slot, text = np.array(values, np.uint64)[place], np.array(slots, np.uint64)[place], np.searchsorted(chars.breaks, at)
    yield False, _hashed_windows(value, np.where(slot == NAME_SLOT, 0, slot), text, len(texts), 0, wanted)
    if len(word):
        # Names with one blank or hyphen between them are one name.
        name = slot == NAME_SLOT
        joined = name[1:] & name[:-1] & (np.diff(word) == 2)
        joined &= (at[1:] - starts[word[1:] - 1] == 1) & np.isin(points[at[1:] - 1], [ord(" "), ord("-")])
        starting = np.append(True, ~joined)
        run = np.cumsum(starting) - 1
        first = np.flatnonzero(starting | (np.bincount(run)[run] > NAME_WORDS))
        yield True, _hashed_windows(np.add.reduceat(value, first), slot[first], text[first], len(texts), 1, wanted)


def _hashed_windows(value: np.ndarray, slot: np.ndarray, text: np.ndarray, texts: int, seed: int, wanted: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """The windows of one template; those of different seeds never meet.

    A text of fewer words is one window.  A window of slots alone would be like
    very many others, so its values count as they are.
    """
    first = np.searchsorted(text, np.arange(texts + 1))
    here = np.arange(len(text))
    size = np.minimum(first[text + 1] - here, WINDOW_WORDS)
    start = np.flatnonzero((size == WINDOW_WORDS) | (here == first[text]))
    nth = np.arange(WINDOW_WORDS)
    inside = nth < size[start][:, None]
    words = np.minimum(start[:, None] + nth, len(text) - 1)
    slots, values = np.where(inside, slot[words], 0), np.where(inside, value[words], 0)
    literal = (inside & (slots == 0)).any(1)
    hashed = np.full(len(start), seed, np.uint64)
    for k in nth:
        hashed = (hashed ^ np.where(literal & (slots[:, k] > 0), slots[:, k], values[:, k])) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    kept = slice(None)
    if wanted is not None:
        bit = hashed % np.uint64(MAP_BITS)
        kept = (wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    start = start[kept]
    return text[start], start - first[text[start]], hashed[kept], np.where(slots > 0, values | np.uint64(1), 0)[kept]


def _windows(rows: DataFrame, names: list[str], wanted: np.ndarray | None = None) -> DataFrame:
    """Windows of both templates of the last column's texts with the other columns; only those that ``wanted`` may hold."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_list(batch.column(len(names)))
            for a, b in slices(texts):
                for named, (text, place, hashed, held) in template_windows(texts[a:b], wanted):
                    own = pa.array(a + text)
                    values = pa.ListArray.from_arrays(np.arange(0, held.size + 1, WINDOW_WORDS, dtype=np.int32), pa.array(held.view(np.int64).ravel()))
                    columns = [c.take(own) for c in batch.columns[:-1]]
                    columns += [pa.array([named] * len(own), pa.bool_()), pa.array(place.astype(np.int32)), pa.array(hashed.view(np.int64)), values]
                    yield pa.RecordBatch.from_arrays(columns, [*names, "named", "place", "window", "held"])

    kinds = [f"{n} {rows.schema[n].dataType.simpleString()}" for n in names]
    return rows.select(*names, "text").mapInArrow(scan, ", ".join([*kinds, "named boolean, place int, window bigint, held array<bigint>"]))


def slot_values(matches: list[dict]) -> tuple[bool, bool]:
    """Whether a passage replaces each value of the question by one value (nearly) everywhere, and whether it keeps them all.

    Where a window of the question stands at several places, the one counts that
    is in step with most other windows, and the last of those.
    """
    steps = Counter(m["there"] - m["here"] for m in matches)
    chosen: dict[int, dict] = {}
    for match in matches:
        other = chosen.get(match["here"])
        if not other or steps[match["there"] - match["here"]] >= steps[other["there"] - other["here"]]:
            chosen[match["here"]] = match
    pairs = defaultdict(Counter)
    for match in chosen.values():
        for own, other in zip(match["asked"], match["held"]):
            if own:
                pairs[own][other] += 1
    total = sum(sum(c.values()) for c in pairs.values())
    return sum(max(c.values()) for c in pairs.values()) >= 0.9 * total, all(set(c) == {own} for own, c in pairs.items())


def best_passage(matches: list[dict], windows: int, least: float) -> tuple[float, bool] | None:
    """The largest share of a question's windows that one passage holds, and whether all its values are unchanged there.

    None if no passage holds the ``least`` share with consistent values.
    ``matches``: places in document (``there``) and question (``here``), with both values of each slot.
    """
    matches = sorted(matches, key=lambda m: m["there"])
    reach = windows + windows // 4 + WINDOW_WORDS
    inside: Counter = Counter()
    best, start = (0, False), 0
    for end, match in enumerate(matches, 1):
        inside[match["here"]] += 1
        while match["there"] - matches[start]["there"] >= reach:
            inside[matches[start]["here"]] -= 1
            if not inside[matches[start]["here"]]:
                del inside[matches[start]["here"]]
            start += 1
        last = end == len(matches) or matches[end]["there"] > match["there"]
        if last and len(inside) >= least * windows and (len(inside), True) > best:
            consistent, same = slot_values(matches[start:end])
            if consistent:
                best = max(best, (len(inside), same))
    return (best[0] / windows, best[1]) if best[0] else None


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Benchmark items that stand in documents, word for word or with other values.

    Returns a row per document and item: the id, ``text_hash`` (xxhash64 of the
    document's text, null as empty), the item's id, ``share`` (of the item's
    windows of five words) and ``same_values``.  An item of less than five words
    is found only where it is a whole document; null and empty texts hold
    nothing.  Rows that repeat an id with the same text count once.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    items = benchmark.select(F.col(item_col).alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    asked = stage_table(_windows(items, ["item"]), "benchmark-windows")
    bits = asked.select(F.pmod(F.conv(F.hex("window"), 16, 10).cast("decimal(20,0)"), F.lit(MAP_BITS)).cast("int").alias("bit")).distinct()
    marks = np.zeros(MAP_BITS, np.uint8)
    marks[[r.bit for r in bits.toLocalIterator()]] = 1
    wanted = np.packbits(marks, bitorder="little")

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    held = _windows(rows, ["id", "text_hash"], wanted)
    sizes = asked.groupBy("item", "named").agg(F.countDistinct("place").alias("windows"))
    asked = asked.join(sizes, ["item", "named"]).select("window", "item", "named", "windows", F.col("place").alias("here"), F.col("held").alias("asked"))
    pairs = (
        held.drop("named")
        .join(asked, "window")
        .groupBy("id", "text_hash", "item", "named", "windows")
        .agg(F.collect_set(F.struct(F.col("place").alias("there"), "here", "asked", "held")).alias("matches"))
        .where(F.size("matches") >= F.lit(least) * F.col("windows"))
    )

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best_passage(m, w, least) for m, w in zip(batch.column(5).to_pylist(), batch.column(4).to_pylist())]
            own = pa.array([i for i, f in enumerate(found) if f], pa.int64())
            shares = [pa.array([f[k] for f in found if f], t) for k, t in ((0, pa.float64()), (1, pa.bool_()))]
            yield pa.RecordBatch.from_arrays([c.take(own) for c in batch.columns[:3]] + shares, ["id", "text_hash", "item", "share", "same_values"])

    kinds = {c: pairs.schema[c].dataType.simpleString() for c in ("id", "item")}
    found = pairs.mapInArrow(check, f"id {kinds['id']}, text_hash bigint, item {kinds['item']}, share double, same_values boolean")
    best = found.groupBy("id", "text_hash", "item").agg(F.max(F.struct("share", "same_values")).alias("best"))
    return best.select("id", "text_hash", "item", "best.*").withColumnsRenamed({"id": id_col, "item": item_col})
