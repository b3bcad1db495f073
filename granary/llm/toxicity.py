"""Toxicity of documents by a support vector machine on a string kernel.

The kernel counts common subsequences of three characters, which may have gaps,
so a disguised insult (``id.i0t``, ``m o r o n``) stays close to the plain one.
A sentence is as toxic as its most toxic fragment (a word, or single letters in
a row), and a document as its most toxic sentence.  The machine is trained on
fragments of labelled texts and works on a few landmark strings (Nyström).  The
kernel is a product of feature vectors, so the trained machine is one weight
per subsequence and scoring needs no landmark.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import batched, combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm.text_arrays import BREAK, Chars, cut_long, slices, text_list
from granary.session import stage_table

# Labelled documents that the machine learns from, at most; drawn by a hash of their ids.
TRAINING_ROWS = 20_000
# Fragments of each kind that it learns from, at most; toxic ones by how much they tell, clean ones by how toxic they look.
TOXIC_FRAGMENTS, CLEAN_FRAGMENTS, HARD_ROUNDS, LANDMARKS = 1500, 1500, 5, 512
DECAY, SPAN, SYMBOLS = 0.6, 6, 40
START, END = "\x01", "\x02"  # marks around a fragment, so that its ends count
# Longer fragments are scored in overlapping windows.
WINDOW = 24
PUNCTUATION = ".,;:!?\"'()[]{}<>|*#&%-_/…«»„“”"
# Windows that are scored at once, and characters of scored words that a Python worker remembers (about ten bytes each).
WINDOWS_AT_ONCE, REMEMBERED = 4096, 5_000_000
GAPS = [(j, k, DECAY ** (k + 1)) for j, k in combinations(range(1, SPAN), 2)]


@cache
def symbol_codes() -> np.ndarray:
    """The symbol of each code point: a letter whatever its case, look-alike digits and signs as letters; 0 is none."""
    codes = (27 + np.arange(0x110000) % 11).astype(np.uint8)
    codes[97:123] = np.arange(1, 27)
    for sign, letter in zip("013457@$", "oieastas"):
        codes[ord(sign)] = ord(letter) - 96
    codes[[0, ord(START), ord(END)]] = 0, 38, 39
    return codes


def fragment(word: str) -> str:
    """A word in lower case, without punctuation around it, between the end marks."""
    return f"{START}{word.lower().strip(PUNCTUATION)}{END}"


def windows(words: list[str]) -> Iterator[tuple[int, str]]:
    """Overlapping windows over each word, with the word's number."""
    for i, word in enumerate(map(fragment, words)):
        for at in range(0, max(1, len(word) - WINDOW // 2), WINDOW // 2):
            yield i, word[at : at + WINDOW]


def code_matrix(strings: Iterable[str]) -> np.ndarray:
    """Symbols of each string, padded with 0."""
    strings = list(strings)
    width = max(map(len, strings), default=0) + SPAN
    points = np.frombuffer("".join(s.ljust(width, "\0") for s in strings).encode("utf-32-le", "replace"), np.uint32)
    return symbol_codes()[points].reshape(len(strings), width).astype(np.int32)


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each way to leave gaps: the subsequence that starts at each place (0: it leaves the string), and its weight."""
    inside = codes.shape[1] - SPAN
    first = codes[:, :inside]
    for j, k, weight in GAPS:
        second, third = codes[:, j : inside + j], codes[:, k : inside + k]
        yield np.where(third > 0, (first * SYMBOLS + second) * SYMBOLS + third, 0), weight


def features(codes: np.ndarray) -> np.ndarray:
    """The kernel's feature vector of each string, of length 1 (or 0 for strings of less than three characters)."""
    size = len(codes) * SYMBOLS**3
    rows = np.arange(len(codes))[:, None] * SYMBOLS**3
    places, weights = zip(*(((rows + found).ravel(), np.full(found.size, weight)) for found, weight in subsequences(codes)))
    out = np.bincount(np.concatenate(places), np.concatenate(weights), size).astype(np.float32).reshape(len(codes), -1)
    out[:, 0] = 0
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass
class ToxicityModel:
    """Weight of each subsequence, and the line that turns a document's strongest fragment into odds."""

    weights: np.ndarray
    slope: float = 0.0
    offset: float = 0.0
    known: dict[str, float] = field(default_factory=dict, repr=False)
    known_size: int = 0

    def fragment_margins(self, words: list[str]) -> np.ndarray:
        """How toxic each fragment is: 0 for none, about 1 for a learned insult."""
        out = np.zeros(len(words))
        if self.weights.any():
            for part in batched(windows(words), WINDOWS_AT_ONCE):
                owner, strings = zip(*part)
                np.maximum.at(out, np.array(owner), self._margins(code_matrix(strings)))
        return out

    def _margins(self, codes: np.ndarray) -> np.ndarray:
        total = np.zeros(len(codes))
        for found, weight in subsequences(codes):
            total += weight * self.weights[found].sum(1)
        some = np.flatnonzero(total > 0)
        if not len(some):
            return np.zeros(len(codes))
        # The norm needs equal subsequences of a string added up first.
        rows = np.arange(len(some))[:, None] * SYMBOLS**3
        found, weight = zip(*((found + rows, np.full(found.shape, weight)) for found, weight in subsequences(codes[some])))
        found, weight = np.concatenate(found, None), np.concatenate(weight, None)
        real = found % SYMBOLS**3 > 0
        order = np.argsort(found[real], kind="stable")
        found, weight = found[real][order], weight[real][order]
        start = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        sums = np.add.reduceat(weight, start)
        norm = np.sqrt(np.bincount(found[start] // SYMBOLS**3, weights=sums**2, minlength=len(some)))
        out = np.zeros(len(codes))
        out[some] = total[some] / np.maximum(norm, 1e-9)
        return out

    def strongest(self, texts: list[str]) -> np.ndarray:
        """The margin of the most toxic fragment of each text."""
        parts, owner = [], []
        for i, text in enumerate(texts):
            cuts = cut_long(text)
            parts += cuts
            owner += [i] * len(cuts)
        out = np.zeros(len(texts))
        for a, b in slices(parts):
            np.maximum.at(out, owner[a:b], self._strongest(parts[a:b]))
        return out

    def _strongest(self, texts: list[str]) -> np.ndarray:
        chars = Chars(texts)
        kind = np.minimum(chars.classes, 1)
        kind[chars.classes == BREAK] = BREAK
        starts = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]))
        coded = chars.tokens(starts).dictionary_encode()
        words = [w.decode() for w in coded.dictionary.to_pylist()]
        new = [w for w in words if w not in self.known]
        found = dict(zip(new, self.fragment_margins(new).tolist()))
        margin = np.array([found[w] if w in found else self.known[w] for w in words])[coded.indices.to_numpy()]
        self._remember(found)
        margin[kind[starts] != 1] = 0
        text = np.searchsorted(chars.breaks, starts)
        out = np.zeros(len(texts))
        np.maximum.at(out, text, margin)
        # Three or more single characters in a row are one fragment.
        length = np.diff(np.append(starts, len(kind)))
        word = np.flatnonzero(kind[starts] == 1)
        single = (length[word] == 1).astype(np.int8)
        edge = np.flatnonzero(np.diff(np.concatenate([[0], single, [0]])))
        for a, b in zip(edge[::2], edge[1::2]):
            if b - a >= 3:
                at, own = starts[word[a:b]], text[word[a:b]]
                for t in np.unique(own):
                    joined = "".join(map(chr, chars.points[at[own == t]]))
                    out[t] = max(out[t], *self.fragment_margins([joined]))
        return out

    def _remember(self, margins: dict[str, float]) -> None:
        size = sum(len(w) + 10 for w in margins)
        if self.known_size + size > REMEMBERED:
            self.known.clear()
            self.known_size = 0
        if size <= REMEMBERED:
            self.known.update(margins)
            self.known_size += size

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.strongest(texts) + self.offset)))


def train_machine(toxic: list[str], clean: list[str], cost: float = 10.0) -> np.ndarray:
    """Weights of the subsequences from toxic and clean fragments (squared hinge loss, both classes of equal weight)."""
    if not toxic or not clean:
        return np.zeros(SYMBOLS**3, np.float32)
    rng = np.random.default_rng(0)
    # Clean fragments come with those most like the toxic ones first.
    marks = [*toxic[: LANDMARKS // 2], *clean[: LANDMARKS // 4], *rng.permutation(clean[LANDMARKS // 4 :])[: LANDMARKS // 4].tolist()]
    base = features(code_matrix(map(fragment, marks)))
    used = np.flatnonzero(base.any(0))
    base = base[:, used]
    values, axes = np.linalg.eigh(base @ base.T)
    axes = axes / np.sqrt(np.maximum(values, 1e-3))  # maps kernel values to Nyström coordinates
    strings = [*toxic, *clean]
    near = np.concatenate([features(code_matrix(map(fragment, strings[i : i + 200])))[:, used] @ base.T for i in range(0, len(strings), 200)]) @ axes
    side = np.repeat([1.0, 0.0], [len(toxic), len(clean)])  # no offset: a fragment like none of the landmarks has margin 0
    weight = cost * np.repeat([0.5 / len(toxic), 0.5 / len(clean)], [len(toxic), len(clean)]) * len(side)
    coordinates = np.zeros(near.shape[1])
    for _ in range(30):  # Newton steps: only clean fragments above their side and toxic ones below it count
        margin = near @ coordinates
        active = np.where(side > 0, margin < 1, margin > 0)
        own = near[active] * weight[active, None]
        new = np.linalg.solve(near[active].T @ own + np.eye(near.shape[1]), own.T @ side[active])
        if np.allclose(new, coordinates, atol=1e-6):
            break
        coordinates = new
    weights = np.zeros(SYMBOLS**3, np.float32)
    weights[used] = base.T @ (axes @ coordinates)
    return weights


def share_at_odds(rate: float, times: float) -> float:
    """The share whose odds are so many times those of ``rate``; below 1 for every rate below 1."""
    return times * rate / (1 - rate + times * rate)


def _odds_line(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression, lightly held towards zero.

    Where most labels are toxic, both classes weigh the same: such labels were
    picked, and a text without toxic fragments must not count as toxic for it.
    """
    x = np.stack([margins, np.ones(len(margins))], 1)
    weight = np.where(labels > 0, min(1.0, (1 - labels.mean()) / labels.mean()), 1.0)
    line = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ line))
        slope = x.T @ (weight * (labels - chance)) - np.array([0.01, 1e-3]) * line
        bend = (x * (weight * chance * (1 - chance))[:, None]).T @ x + np.diag([0.01, 1e-3])
        step = np.linalg.solve(bend, slope)
        line = line + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(0.0, line[0])), float(line[1])


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different word of each text, with the text's label and company.

    Near copies share their company, the smallest hashes of their words, and so count as one document.
    """
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), text_list(batch.column(1))):
            words = set(re.findall(r"\w+", text.lower()))
            company = crc32(repr(heapq.nsmallest(4, (crc32(w.encode()) for w in words))).encode())
            kept = [w for w in words if 3 <= len(w) <= WINDOW - 2]
            columns = [pa.array([label] * len(kept), pa.int32()), pa.array([company] * len(kept), pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["label", "company", "word"])


def independent_words(words: np.ndarray, places: np.ndarray, total: int) -> list[str]:
    """Words of toxic documents, most frequent first, without those that only keep company with another one.

    ``words`` and ``places`` name a word and a document it stands in, each pair
    once.  A word that stands almost only where a more frequent one does, more
    often than chance allows, comes from copies of the same few documents.
    """
    names, word = np.unique(words.astype(str), return_inverse=True)
    place = np.unique(places, return_inverse=True)[1]
    stands = np.zeros((len(names), place.max(initial=-1) + 1), bool)
    stands[word, place] = True
    often = stands.sum(1)
    kept: list[int] = []
    for i in np.lexsort([names, -often]).tolist():
        shared = stands[kept][:, stands[i]].sum(1)
        if not ((shared >= 0.85 * often[i]) & ((often[kept] / total) ** often[i] < 1e-3)).any():
            kept.append(i)
    return names[kept].tolist()


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on the documents that ``labels`` (id and 0 or 1) names, TRAINING_ROWS of them at most.

    Toxic fragments are words that stand in toxic documents far more often than
    chance allows.  Without labels of both kinds, or without such words, the
    model gives every text the same score.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id is not null and label in (0, 1)")
    count = labels.count()
    share = min(1.0, 0.97 * TRAINING_ROWS / max(1, count))
    drawn = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).groupBy("id").agg(F.max("label").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(drawn), "id")
    totals = texts.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    if not totals.n or not 0 < totals.toxic < totals.n:
        rate = (1 + (totals.toxic or 0)) / (2 + totals.n)
        return ToxicityModel(np.zeros(SYMBOLS**3, np.float32), 0.0, float(np.log(rate / (1 - rate))))
    rate = totals.toxic / totals.n

    kinds = "label int, company bigint, word string"
    places = texts.select(F.col("label").cast("int"), "text").mapInArrow(_labelled_words, kinds).groupBy("word", "company").agg(F.max("label").alias("label"))
    places = stage_table(places, "word-places")
    counts = stage_table(places.groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")), "word-labels")
    often = counts.where("n >= 3")
    own = F.col("toxic") / F.col("n")
    # Log-likelihood gain of the word's own rate of toxic documents over the common one, against chance among so many words.
    gain = F.col("toxic") * F.log(own / rate) + F.when(own < 1, (F.col("n") - F.col("toxic")) * F.log((1 - own) / (1 - rate))).otherwise(0)
    told = (own > max(0.5, share_at_odds(rate, 3))) & (gain > float(np.log(max(2, often.count()))))
    found = often.where(told).orderBy(F.desc(gain), "word").limit(TOXIC_FRAGMENTS).select("word")
    seen = places.where("label = 1").join(F.broadcast(found), "word").select("word", "company").toPandas()
    toxic = independent_words(seen["word"].to_numpy(), seen["company"].to_numpy(), totals.toxic)
    clean_words = counts.where(own <= share_at_odds(rate, 1.5))
    order, clean, model = F.xxhash64("word"), {}, ToxicityModel(np.zeros(SYMBOLS**3, np.float32))
    for _ in range(HARD_ROUNDS):
        hardest = clean_words.orderBy(order, "word").limit(CLEAN_FRAGMENTS).select("word").collect()
        clean = dict.fromkeys(r.word for r in hardest) | clean
        model = ToxicityModel(train_machine(toxic, list(clean)))
        if not toxic:
            break
        order = F.desc(_column(model.fragment_margins, "word"))  # next, the clean words that look most toxic
    seen = texts.select("label", _column(model.strongest, "text").alias("margin")).toPandas()
    model.slope, model.offset = _odds_line(seen["margin"].to_numpy(), seen["label"].to_numpy(float))
    return model


def _column(score, text: str) -> Column:
    """A function from texts to numbers as a column."""

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return pa.array(score(text_list(column)))

    return scored(F.col(text))


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """The chance that a text is toxic, from 0 to 1; null counts as empty."""
    return _column(model.scores, text_col)
