"""Language of texts by sparse multinomial logistic regression on character n-grams.

A text's features are its n-grams of one to three characters within words,
weighted by TF-IDF and hashed into buckets.  The weights are learned one
document at a time with follow-the-regularised-leader; its elastic-net penalty
leaves most of them at zero.  A temperature, fitted on documents kept apart,
then turns the model's scores into chances that can be taken at their word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.text_arrays import LETTER, char_classes, cut_long, text_list

# Documents that the weights are learned from, at most, per language; drawn by a hash of their ids.
ROWS_PER_LANGUAGE = 1000
BUCKETS = 1 << 16
UNKNOWN = "und"
# Learning rate and its smoothing, absolute and squared penalty, and passes over the sample.
ALPHA, BETA, ABSOLUTE, SQUARED, PASSES = 0.5, 1.0, 0.02, 0.001, 4


def _word_ngrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the n-grams within the words of a text; a blank marks each end of a word."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = char_classes()[points] == LETTER
    stays = letter | np.append(True, letter[:-1])
    points = np.where(letter, points, 32)[stays].astype(np.uint32)
    inside = points != 32
    mixed = points * np.uint32(0x9E3779B1)
    yield (mixed[inside] >> 16).astype(np.int64)
    pair = (mixed[:-1] ^ (mixed[:-1] >> 15)) * np.uint32(0x85EBCA6B) + mixed[1:]
    yield (pair >> 16).astype(np.int64)
    three = (pair[:-1] ^ (pair[:-1] >> 15)) * np.uint32(0xC2B2AE35) + mixed[2:]
    yield (three[inside[1:-1]] >> 16).astype(np.int64)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a whole text fills, ascending, and how often; none for a text without letters."""
    found = [ngrams for part in cut_long(text) for ngrams in _word_ngrams(part)]
    if not any(map(len, found[::3])):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    if sum(map(len, found)) < 4000:
        return np.unique(np.concatenate(found), return_counts=True)
    counts = sum(np.bincount(ngrams, minlength=BUCKETS) for ngrams in found)
    filled = np.flatnonzero(counts)
    return filled, counts[filled]


@dataclass
class LanguageModel:
    """Weights per bucket and language, inverse document frequencies, and the temperature of the scores."""

    languages: list[str]
    weights: np.ndarray
    rarity: np.ndarray
    temperature: float = 1.0

    def features(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF values of length 1."""
        values = (1 + np.log(counts)) * self.rarity[buckets]
        return values / max(float(np.linalg.norm(values)), 1e-9)

    def chances(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(self.features(buckets, counts) @ self.weights[buckets] / self.temperature)

    def predict(self, text: str) -> tuple[str, float]:
        buckets, counts = ngram_counts(text)
        if not len(buckets) or not self.languages:
            return UNKNOWN, 0.0
        chances = self.chances(buckets, counts)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(-1, keepdims=True))
    return grown / grown.sum(-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], n_languages: int) -> np.ndarray:
    """Weights per bucket and language, learned from (buckets, values, language number) row by row."""
    pull = np.zeros((BUCKETS, n_languages))  # sum of gradients, less what the weights already follow
    energy = np.zeros((BUCKETS, n_languages))  # sum of squared gradients

    def weights(buckets=slice(None)) -> np.ndarray:
        z = pull[buckets]
        own = np.sign(z) * np.maximum(np.abs(z) - ABSOLUTE, 0)
        return -own / ((BETA + np.sqrt(energy[buckets])) / ALPHA + SQUARED)

    rng = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            buckets, values, language = rows[i]
            now = weights(buckets)
            error = softmax(values @ now)
            error[language] -= 1
            gradient = values[:, None] * error
            grown = energy[buckets] + gradient**2
            pull[buckets] += gradient - (np.sqrt(grown) - np.sqrt(energy[buckets])) / ALPHA * now
            energy[buckets] = grown
    return weights().astype(np.float32)


def best_temperature(scores: np.ndarray, languages: np.ndarray) -> float:
    """The temperature under which the true languages are likeliest."""
    if not len(scores):
        return 1.0
    tried = np.geomspace(0.02, 20, 120)
    chance = [softmax(scores / t)[np.arange(len(scores)), languages] for t in tried]
    return float(tried[np.argmax([np.log(np.maximum(c, 1e-12)).mean() for c in chance])])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of the task fill each bucket."""
    documents = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in text_list(batch.column(0)):
            documents[ngram_counts(text)[0]] += 1
    filled = np.flatnonzero(documents)
    yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(documents[filled])], ["bucket", "n"])


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, counts = zip(*map(ngram_counts, text_list(batch.column(1))))
        columns = [pa.array([x.astype(np.int32) for x in part], pa.list_(pa.int32())) for part in (buckets, counts)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["lang", "buckets", "counts"])


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn to tell the languages of documents apart.

    Document frequencies come from all given documents with a language, the
    weights from ROWS_PER_LANGUAGE of each at most.  Rows without a language
    or without letters teach nothing; without any others, the model knows no
    language.  One document in five of the sample sets the temperature alone.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null"
    )
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(BUCKETS))
    often = known.select("text").mapInArrow(_document_frequencies, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    documents = np.zeros(BUCKETS)
    documents[often["bucket"].to_numpy(int)] = often["n"].to_numpy()
    model = LanguageModel(languages, np.zeros((BUCKETS, len(languages)), np.float32), 1 + np.log((1 + sum(sizes.values())) / (1 + documents)))

    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 0.9 * ROWS_PER_LANGUAGE / n))))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    sample = drawn.select("lang", "text").mapInArrow(_sample_features, "lang string, buckets array<int>, counts array<int>").toPandas()
    number = {lang: i for i, lang in enumerate(languages)}
    rows = [
        (np.asarray(b), model.features(np.asarray(b), np.asarray(c)), number[lang])
        for lang, b, c in sample.itertuples(index=False)
        if len(b)
    ]
    rows.sort(key=lambda r: (r[2], len(r[0]), r[0].tolist(), r[1].tolist()))  # the same model whatever the order of the tasks
    learned = [r for i, r in enumerate(rows) if i % 5]
    model.weights = follow_the_leader(learned or rows, len(languages))
    apart = rows[::5]
    model.temperature = best_temperature(np.array([v @ model.weights[b] for b, v, _ in apart]), np.array([r[2] for r in apart], int))
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of each whole text (``lang_pred``) and its chance (``score``), a row per input row.

    A null text, one without letters, and any text under a model that knows no
    language get ``und`` and 0.  Only the text decides.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text) for text in text_list(batch.column(1))]
            lang, score = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
