"""Lines with an extra or missing comma, put back into the layout.

One comma too many or too few moves every later field of a line to a place where
it means something else.  Area name and year show which lines have moved.  Where
the comma belongs is decided by what sound lines hold: which kind of value each
position has, how the figures of a commodity relate in size, and how often
domestic use is exactly production plus imports less exports.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions.fields import trim_control
from granary.layout import COUNTRY_POS, POSITIONAL_FIELDS, YEAR_POS

INTEGER = "^(0|-?[1-9][0-9]{0,17})$"
DECIMAL = "^-?[0-9]{1,18}[.][0-9]{1,18}$"
# Other texts count as themselves where they fill at least this share of a position.
COMMON = 0.001
LAW = ("production", "imports", "exports", "domestic_use")


def _kind(value: Column) -> Column:
    return F.when(value.rlike(INTEGER), "0").when(value.rlike(DECIMAL), "0.0").otherwise(value)


def _seat(fields: str, shift: int) -> Column:
    """How well area name and year fit their positions in a line moved by ``shift`` fields: 0 to 2."""
    name, year = (F.coalesce(F.get(fields, F.lit(p + shift)), F.lit("")) for p in (COUNTRY_POS, YEAR_POS))
    return name.rlike(r"\p{L}").cast("int") + trim_control(year).rlike("^[0-9]{4}[*]?$").cast("int")


@dataclass(frozen=True)
class Habits:
    """What sound lines hold.

    ``kinds`` has the log chance of each kind of value per position, ``rare`` that
    of any other.  ``groups`` lists the number positions of each commodity, with
    the mean and covariance of their logarithms; ``laws`` the four positions of the
    balance law and the chance that it holds.
    """

    kinds: list[dict[str, float]]
    rare: list[float]
    groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    laws: list[tuple[np.ndarray, float]]


@dataclass(frozen=True)
class Figures:
    """Numbers read from texts: ``logs`` (NaN where there is none) and ``whole``, the values of those where ``is_whole``."""

    logs: np.ndarray
    whole: np.ndarray
    is_whole: np.ndarray

    def __getitem__(self, at) -> Figures:
        return Figures(self.logs[at], self.whole[at], self.is_whole[at])

    def balances(self) -> tuple[np.ndarray, np.ndarray]:
        """For rows of production, imports, exports and use: whether all are whole, and whether they balance."""
        production, imports, exports, use = self.whole.T
        full = self.is_whole.all(1)
        return full, full & (production + imports - exports == use)


def _read_figures(values: pa.Array) -> Figures:
    is_whole = pc.match_substring_regex(values, INTEGER)
    number = pc.or_(is_whole, pc.match_substring_regex(values, DECIMAL))
    real = pc.fill_null(pc.if_else(number, values, None).cast(pa.float64()), math.nan)
    return Figures(
        np.log1p(np.abs(real.to_numpy(zero_copy_only=False))),
        pc.if_else(is_whole, values, "0").cast(pa.int64()).to_numpy(zero_copy_only=False),
        is_whole.to_numpy(zero_copy_only=False),
    )


def _group_chance(logs: np.ndarray, mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
    """How well the figures of a commodity go together in each row, as a log chance."""
    used = ~np.isnan(logs).all(0)
    logs, mean, cov = logs[:, used], mean[used], cov[used][:, used]
    has = ~np.isnan(logs)
    off = np.where(has, logs - mean, 0.0)
    # Rows that lack the same figures share one inverse.
    _, first, which = np.unique(has @ (1 << np.arange(has.shape[1])), return_index=True, return_inverse=True)
    both = np.where(has[first][:, :, None] & has[first][:, None, :], cov, np.eye(len(mean)))
    inverse, spread = np.linalg.inv(both), np.linalg.slogdet(both)[1]
    distance = np.concatenate([
        np.einsum("ni,nij,nj->n", off[i : i + 4096], inverse[which[i : i + 4096]], off[i : i + 4096], optimize=["einsum_path", (0, 1), (0, 1)])
        for i in range(0, max(len(off), 1), 4096)
    ])
    # A logarithm's chance is spread over more whole numbers the larger they are.
    return -(distance + spread[which] + has.sum(1) * math.log(2 * math.pi)) / 2 - np.where(has, logs, 0).sum(1)


def learn_habits(sound: DataFrame, layout: DataFrame) -> Habits:
    """Learn from the fields (column ``_f``) of lines that haven't moved."""
    cells = sound.select(F.posexplode(F.slice("_f", 1, POSITIONAL_FIELDS)).alias("position", "value"))
    counts = cells.groupBy("position", _kind(F.col("value")).alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    commodities: dict[str, dict[str, int]] = defaultdict(dict)
    for row in layout.filter("commodity IS NOT NULL AND kind IN ('integer', 'decimal')").orderBy("position").collect():
        commodities[row.commodity][row.element] = row.position
    groups = [np.array(list(c.values())) for c in commodities.values()]
    laws = [np.array([c[e] for e in LAW]) for c in commodities.values() if all(e in c for e in LAW)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = [np.zeros((3, len(g), len(g))) for g in groups]
        held = np.zeros((len(laws), 2))
        n_lines = 0
        for batch in batches:
            lines = batch.column(0)
            n_lines += len(lines)
            at = lines.offsets.to_numpy()[:-1, None] + np.arange(POSITIONAL_FIELDS)
            figures = _read_figures(lines.values.take(pa.array(at.ravel())))
            figures = Figures(*(v.reshape(at.shape) for v in (figures.logs, figures.whole, figures.is_whole)))
            for moment, positions in zip(moments, groups):
                logs = figures.logs[:, positions]
                has = (~np.isnan(logs)).astype(float)
                logs = np.nan_to_num(logs)
                moment += [has.T @ has, logs.T @ has, logs.T @ logs]
            for count, positions in zip(held, laws):
                count += [v.sum() for v in figures[:, positions].balances()]
        flat = np.concatenate([*(m.ravel() for m in moments), held.ravel(), [n_lines]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["slot", "value"])

    # Each task sends a few thousand sums, whatever it has read.
    found = {r.slot: r.value for r in sound.select("_f").mapInArrow(sums, "slot bigint, value double").groupBy("slot").agg(F.sum("value").alias("value")).collect()}
    flat = np.array([found.get(i, 0.0) for i in range(sum(3 * len(g) ** 2 for g in groups) + 2 * len(laws) + 1)])
    n_lines = max(int(flat[-1]), 1)
    kinds: list[dict[str, float]] = [{} for _ in range(POSITIONAL_FIELDS)]
    for row in counts.filter(F.col("n") >= COMMON * n_lines).collect():  # at most 1 / COMMON per position
        kinds[row.position][row.kind] = math.log(row.n / (n_lines + 1))
    rare = [math.log(max(1 - sum(map(math.exp, k.values())), 1 / (n_lines + 1)) * 0.01) for k in kinds]

    learned, at = [], 0
    for positions in groups:
        size = len(positions)
        n, first, second = flat[at : at + 3 * size * size].reshape(3, size, size)
        at += 3 * size * size
        known = np.maximum(n, 1)
        cov = (second / known - first * first.T / known**2) * n / (n + 10)
        values, vectors = np.linalg.eigh((cov + cov.T) / 2)
        learned.append((positions, np.diag(first) / np.diag(known), (vectors * np.maximum(values, 1e-3)) @ vectors.T + 1e-2 * np.eye(size)))
    holds = [(positions, (held + 0.5) / (n + 1)) for positions, (n, held) in zip(laws, flat[at:-1].reshape(-1, 2))]
    return Habits(kinds, rare, learned, holds)


class Repair:
    """Puts lines with one comma too many or too few right, many at a time.

    Every place for the comma is judged by the kinds of values; those within
    ``margin`` of the best are judged by their figures as well.
    """

    def __init__(self, habits: Habits, margin: float = 20.0) -> None:
        self.habits, self.margin = habits, margin
        texts = sorted({kind for kinds in habits.kinds for kind in kinds} - {"0", "0.0"})
        self.texts = pa.array(texts, pa.string())
        # Code 0 is any value that is rare, 1 a whole number, 2 a decimal one.
        self.codes = {"0": 1, "0.0": 2} | {text: i for i, text in enumerate(texts, 3)}
        self.chance = np.repeat(np.array(habits.rare)[:, None], len(texts) + 3, axis=1)
        for chance, kinds in zip(self.chance, habits.kinds):
            chance[[self.codes[kind] for kind in kinds]] = list(kinds.values())
        # Numbers split alike whatever their digits, unless some such text has a meaning of its own.
        self.digits_alike = not any(re.fullmatch("[0-9.-]*[1-9][0-9.-]*", text) for text in texts)
        self.cuts: dict[str, np.ndarray] = {}

    def _code(self, text: str) -> int:
        return 1 if re.match(INTEGER, text) else 2 if re.match(DECIMAL, text) else self.codes.get(text, 0)

    def _cuts(self, text: str) -> np.ndarray:
        """Codes of both parts of a text, for every place to cut it."""
        if text not in self.cuts:
            if len(self.cuts) >= 1 << 16:
                self.cuts.clear()
            self.cuts[text] = np.array([(self._code(text[:i]), self._code(text[i:])) for i in range(len(text) + 1)], np.int32)
        return self.cuts[text]

    def restore(self, texts: pa.Array, shift: int) -> list[str]:
        """The lines with a comma too many (``shift`` 1) or too few (-1), put right."""
        fields = pc.split_pattern(texts, ",")
        width, last = YEAR_POS + 2, YEAR_POS + shift
        place = np.arange(width)
        there = place < np.diff(fields.offsets.to_numpy())[:, None]
        values = fields.values.take(pa.array((fields.offsets.to_numpy()[:-1, None] + place)[there]))
        read = _read_figures(values)
        known = pc.fill_null(pc.index_in(values, self.texts), -3).to_numpy(zero_copy_only=False) + 3
        codes = np.zeros(there.shape, np.int64)
        codes[there] = np.where(read.is_whole, 1, np.where(np.isnan(read.logs), known, 2))
        figures = Figures(np.full(there.shape, math.nan), np.zeros(there.shape, np.int64), np.zeros(there.shape, bool))
        figures.logs[there], figures.whole[there], figures.is_whole[there] = read.logs, read.whole, read.is_whole

        def chances(position: np.ndarray) -> np.ndarray:
            fits = there & (position >= 0) & (position <= YEAR_POS) & (place <= last)
            return np.where(fits, self.chance[np.clip(position, 0, YEAR_POS), codes], 0.0)

        zero = np.zeros((len(there), 1))
        before = np.hstack([zero, np.cumsum(chances(place), axis=1)])
        after = np.hstack([np.cumsum(chances(place - shift)[:, ::-1], axis=1)[:, ::-1], zero])
        rest = before[:, :-1] + after[:, 1:]

        open_to = there & (place < COUNTRY_POS + max(shift, 0))
        index = np.zeros(there.shape, np.int64)
        index[there] = np.arange(len(values))
        if shift > 0:
            empty = np.zeros(there.shape, bool)
            empty[there] = pc.equal(values, "").to_numpy(zero_copy_only=False)
            row, at = np.nonzero(open_to & empty)
            cut, score = np.zeros_like(row), rest[row, at]
        else:
            row, at = np.nonzero(open_to)
            whole = values.take(pa.array(index[row, at]))
            if self.digits_alike:
                whole = pc.if_else(pc.match_substring_regex(whole, "^[0-9.-]*$"), pc.replace_substring_regex(whole, "[1-9]", "1"), whole)
            whole = whole.dictionary_encode()
            parts = [self._cuts(text) for text in whole.dictionary.to_pylist()]
            which, sizes = whole.indices.to_numpy(), np.array([len(p) for p in parts], np.int64)
            n = sizes[which]
            cut = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            left, right = np.concatenate(parts or [np.zeros((0, 2), np.int32)])[np.repeat((np.cumsum(sizes) - sizes)[which], n) + cut].T
            row, at = np.repeat(row, n), np.repeat(at, n)
            score = rest[row, at] + self.chance[at, left] + self.chance[at + 1, right]
        lines = texts.to_pylist()
        if not len(row):
            return lines
        found, first = np.unique(row, return_index=True)
        best = np.full(len(lines), -math.inf)
        best[found] = np.maximum.reduceat(score, first)
        near = score >= best[row] - self.margin
        row, at, cut, score = row[near], at[near], cut[near], score[near]

        halves = None
        if shift < 0:
            split = list(zip(values.take(pa.array(index[row, at])).to_pylist(), cut.tolist()))
            halves = [_read_figures(pa.array(part, pa.string())) for part in ([v[:c] for v, c in split], [v[c:] for v, c in split])]
        score = score + self._figure_chance(figures, row, at, shift, halves)
        order = np.lexsort((-score, row))
        for i in order[np.unique(row[order], return_index=True)[1]].tolist():
            parts = lines[row[i]].split(",", at[i] + 1)
            parts[at[i] : at[i] + 1] = [parts[at[i]][: cut[i]], parts[at[i]][cut[i] :]] if shift < 0 else []
            lines[row[i]] = ",".join(parts)
        return lines

    def _figure_chance(self, figures: Figures, row: np.ndarray, at: np.ndarray, shift: int, halves: list[Figures] | None) -> np.ndarray:
        """How well the figures go together in each line of ``row``, mended at field ``at``."""

        def mended(positions: np.ndarray, some: np.ndarray | slice = slice(None)) -> Figures:
            own, here = row[some, None], at[some, None]
            out = figures[own, np.clip(np.where(positions < here, positions, positions + shift), 0, None)]
            for i, half in enumerate(halves or []):
                line, column = np.nonzero(positions == here + i)
                for to, source in zip((out.logs, out.whole, out.is_whole), (half.logs, half.whole, half.is_whole)):
                    to[line, column] = source[some][line]
            return out

        total = np.zeros(len(row))
        n = len(figures.logs)
        for positions, mean, cov in self.habits.groups:
            # Only a comma among a commodity's own fields changes which figures meet there.
            ahead, behind = positions.max() < at, positions.min() >= at + (2 if shift < 0 else 0)
            inside = ~ahead & ~behind
            moved = figures.logs[:, np.clip(positions + shift, 0, None)]
            chance = _group_chance(np.concatenate([figures.logs[:, positions], moved, mended(positions, inside).logs]), mean, cov)
            total[ahead] += chance[:n][row[ahead]]
            total[behind] += chance[n : 2 * n][row[behind]]
            total[inside] += chance[2 * n :]
        for positions, holds in self.habits.laws:
            line = mended(positions)
            full, balanced = line.balances()
            total += np.where(balanced, math.log(holds) + line.logs[:, 3], np.where(full, math.log(1 - holds), 0.0))
        return total


def realigned_lines(lines: DataFrame, layout: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``restored_text``: the line with its extra comma removed or its missing one put back.

    Only commas change.  A line whose area name and year are in place stays as it
    is; NULL stays NULL.  Headers count as lines and should be left out.
    """
    fields = F.split(text_col, ",", -1)
    seats = {shift: _seat("_f", shift) for shift in (-1, 0, 1)}
    shift = F.when(seats[0] >= F.greatest(seats[-1], seats[1]), 0).when(seats[1] >= seats[-1], 1).otherwise(-1)
    # Behind an inline, a line is split once and not again in each condition.
    split = lines.select(F.inline(F.array(F.struct(fields.alias("_f")))))
    sound = split.filter((seats[0] == 2) & (seats[-1] < 2) & (seats[1] < 2))
    habits = learn_habits(sound, layout)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema), "restored_text string"])

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair = Repair(habits)
        for batch in batches:
            restored = np.array(batch.column(text_col).to_pylist(), object)
            shifts = batch.column("_shift").to_numpy()
            for shift in (-1, 1):
                moved = np.flatnonzero(shifts == shift)
                # Some thousand lines at a time bound the memory that all their places for a comma take.
                for i in range(0, len(moved), 2048):
                    some = moved[i : i + 2048]
                    restored[some] = repair.restore(pa.array(restored[some], pa.string()), shift)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(restored, pa.string())], [*batch.schema.names[:-1], "restored_text"])

    moved = lines.withColumn("_f", fields).withColumn("_shift", F.coalesce(shift, F.lit(0))).drop("_f")
    return moved.mapInArrow(restore, schema)
