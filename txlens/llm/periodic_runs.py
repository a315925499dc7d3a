"""Stretches of a text that repeat with a fixed period, such as menus, tables
and stuck generators, and texts with each of them cut down to one period.

Periods of up to five words show when words are compared with those just before.
Longer ones are found by string synchronising sets.  At each scale of t words
(4, 8, 16, ...) a position is selected if the passage of t words with the least
hash within the next t positions is the first or the last of them.  Selection
depends on the next 2t words alone, so it is the same wherever they recur, and a
run with a period from 1.5t to 3t holds two selected positions with equal words
a period apart.  Such pairs propose the period; extending them gives the run.
Passages that repeat with a period of a third of t or less would be selected
everywhere, so they are left out; smaller scales have found their runs already.

All texts of a batch are handled together, as arrays of word numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from txlens.llm.words import split_words, steps

#: Least length of a run: this many words and this many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
RUNS = "array<struct<start: long, length: long, period: long>>"
#: Bytes of text handled at once; the arrays take some hundred bytes a word.
STEP_BYTES = 2_000_000
#: Periods found by comparing words directly; the scale of four words starts above.
DIRECT = 5
#: Passages of up to 2 ** JUMPS words are compared at once when runs are extended.
JUMPS = 7
EXCLUDED = np.uint64(2**64 - 1)


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of pairs, in order."""
    x = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _doubled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of passages of 2 * size words, from those of size words."""
    return _mixed(hashes[:-size], hashes[size:])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


class _Runs:
    """Runs of at least MIN_PERIODS periods, by first word and end."""

    def __init__(self, words: np.ndarray):
        self.hashes = [_mixed(words, words)]
        for level in range(JUMPS):
            self.hashes.append(_doubled(self.hashes[-1], 1 << level))
        self.start, self.end, self.period = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        long = end - start >= MIN_PERIODS * period
        start, end, period = (np.concatenate([a, b[long]]) for a, b in ((self.start, start), (self.end, end), (self.period, period)))
        # Multiples of a run's period give the same run; the smallest counts.
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
        self.start, self.end, self.period = start[new], end[new], period[new]

    def _equal_words(self, at: np.ndarray, period: np.ndarray, back: bool = False, enough: np.ndarray | None = None) -> np.ndarray:
        """How many words from ``at`` on (or just before it) equal the word a period
        later.  A count of ``enough`` or more may be too low."""
        count, moving, level = np.zeros(len(at), np.int64), np.arange(len(at)), JUMPS
        while level >= 0:
            size, hashes = 1 << level, self.hashes[level]
            place = at[moving] + (-count[moving] - size if back else count[moving])
            same = moving[hashes[place] == hashes[place + period[moving]]]
            count[same] += size
            if enough is not None:
                same = same[count[same] < enough[same]]
            if level == JUMPS and len(same):
                moving = same
            else:
                moving, level = np.arange(len(at)), level - 1
        return count

    def extend(self, at: np.ndarray, period: np.ndarray) -> None:
        """Add the runs around places where words equal those a period later.
        Places of one run reach each other, so each stretch is compared once."""
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        gap = np.where(np.diff(period) == 0, np.diff(at), np.iinfo(np.int64).max)
        equal = self._equal_words(at, period, enough=np.r_[gap, np.iinfo(np.int64).max])
        apart = equal[:-1] < gap
        first, last = np.r_[True, apart], np.r_[apart, True]
        self.add(at[first] - self._equal_words(at[first], period[first], back=True), (at + equal + period)[last], period[last])

    def compare_neighbours(self) -> None:
        words = self.hashes[0]
        for period in range(1, DIRECT + 1):
            edges = np.diff(np.r_[False, words[:-period] == words[period:], False].astype(np.int8))
            start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + period
            self.add(start, end, np.full(len(start), period))

    def periodic(self, size: int, n: int) -> np.ndarray:
        """Where a passage of ``size`` words has a period of a third of it or less."""
        inside = (3 * self.period <= size) & (self.end - self.start >= size)
        edges = np.bincount(self.start[inside], minlength=n + 1) - np.bincount(self.end[inside] - size + 1, minlength=n + 1)
        return np.cumsum(edges)[:n] > 0


def _selected(hashes: np.ndarray, size: int) -> np.ndarray:
    """The string synchronising set: positions selected by the next 2 * size words.
    ``hashes`` are of passages of ``size`` words, or EXCLUDED."""
    least = _least(hashes, size + 1)
    return np.flatnonzero((least != EXCLUDED) & ((least == hashes[:len(least)]) | (least == hashes[size:])))


def find_runs(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of the runs in texts of ``counts`` words that follow
    each other in ``words`` (numbers from 0), by start, then end."""
    # A number of its own after each text, and some around all, end every comparison.
    pad = 1 << JUMPS
    row = np.insert(words.astype(np.int64), np.cumsum(counts), -1 - np.arange(len(counts)))
    row = np.r_[-1 - len(counts) - np.arange(pad), row, -1 - len(counts) - pad - np.arange(2 * pad)].astype(np.uint64)
    owner = np.r_[np.full(pad, -1), np.repeat(np.arange(len(counts)), counts + 1), np.full(2 * pad, -1)]
    runs = _Runs(row)
    runs.compare_neighbours()

    size, hashes, place = 4, runs.hashes[2], np.arange(len(row))
    sizes = np.r_[counts, 0][owner]
    while True:
        # Texts too short for the scale's least period are left out from here on.
        long = sizes[place] >= MIN_PERIODS * (3 * size // 2)
        if not long.any():
            break
        if not long.all():
            keep = np.flatnonzero(long)
            hashes, place = np.r_[hashes, np.zeros(len(place) - len(hashes), np.uint64)][keep], place[keep]
        if len(hashes) <= 2 * size:
            break
        twice = _doubled(hashes, size)
        usable = np.where(runs.periodic(size, len(row))[place[:len(hashes)]], EXCLUDED, hashes)
        chosen = _selected(usable, size)
        chosen = chosen[np.argsort(twice[chosen], kind="stable")]
        context, at, step = twice[chosen], place[chosen], 1
        while step < len(at):
            apart = at[step:] - at[:-step]
            near = (context[step:] == context[:-step]) & (apart < 3 * size)
            if not near.any():
                break
            near &= 2 * apart >= 3 * size - 1
            if near.any():
                runs.extend(at[:-step][near], apart[near])
            step += 1
        hashes, size = twice, 2 * size

    length = runs.end - runs.start
    kept = length >= MIN_WORDS
    start = runs.start[kept] - pad - owner[runs.start[kept]]
    return start, start + length[kept], runs.period[kept]


def _texts(texts: pa.Array) -> pa.StructArray:
    words, counts = split_words(texts)
    numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    start, end, period = find_runs(numbers, counts)
    first = np.cumsum(counts) - counts
    owner = np.searchsorted(np.cumsum(counts), start, side="right")
    order = np.lexsort((period, start))
    rows = pa.StructArray.from_arrays([pa.array(x[order]) for x in (start - first[owner], end - start, period)], ["start", "length", "period"])
    found = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.bincount(owner, minlength=len(texts)))], pa.int32()), rows)

    n = len(words)
    dropped = np.cumsum(np.bincount(start + period, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0
    left = np.r_[0, np.cumsum(~dropped)]
    kept = pa.ListArray.from_arrays(pa.array(left[np.r_[0, np.cumsum(counts)]], pa.int32()), words.filter(pa.array(~dropped)).cast(pa.string()))
    return pa.StructArray.from_arrays([pa.array(counts), found, pc.binary_join(kept, " ")], ["n_words", "runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """A struct for each text: ``n_words``; ``runs`` (start, length, period), by
    start, then period; and the text ``collapsed``, its words joined by single
    spaces without those that a run repeats after its first period.

    A run is a stretch of MIN_WORDS words and MIN_PERIODS periods or more where
    words a period apart are equal, and which no neighbouring word continues;
    its period is the smallest.  Null, empty and blank texts have no words and no
    runs.  A long text is handled whole, in memory that grows with its words.
    """
    @F.arrow_udf(f"n_words long, runs {RUNS}, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        parts = [_texts(x) for x in steps(texts, STEP_BYTES)]
        return pa.concat_arrays(parts or [_texts(texts)])

    return found(text)
