"""Finds word sequences that repeat in a row, as in looping pages or stuck generators, and keeps them once.

A run is a stretch of words with a smallest period p, long enough and with enough
repeats, that no neighbouring word extends. All runs of a text are found from an
enhanced suffix array (Abouelhoda et al., 2004; Stoye and Gusfield, 2002):

1. The last square of a run, two periods long, starts at suffix i, and the longest
   common prefix of the suffixes i and i + p is exactly p. So both lie in the LCP
   interval of depth p, on different sides of a split.
2. For each split, only the suffixes of its smaller side are looked at: are those
   p words before or behind them on the other side, by the inverse suffix array?
3. The square is rotated to the left as far as the words repeat. Squares that
   reach the same stretch are one run, with the smallest of their periods.

A run holds a sequence of words twice. Words outside of such repeats are left out
before suffixes are sorted, which most texts don't need at all.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickflow.llm.texts import hash_texts, in_short_batches, raw_texts, small_batches, windows

#: Suffixes looked at together.
AT_ONCE = 1 << 21
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _ranges(first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of each range, all in a row, and which range each belongs to."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return first[owner] + np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner], owner


def _ranked(keys: np.ndarray) -> np.ndarray:
    """Dense ranks from 0."""
    order = np.argsort(keys)
    new = np.r_[False, keys[order[1:]] != keys[order[:-1]]]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _repeated(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Flags the words inside any ``width`` words that stand in the same text twice."""
    marks = np.zeros(len(hashes) + 1, np.int64)
    sizes = np.maximum(np.diff(starts) - width + 1, 0)
    at, text = _ranges(starts[:-1], sizes)
    if len(at):
        # Texts are told apart by mixing their number into the hash.
        keys = windows(hashes, width)[at] ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        found = at[order[np.r_[same, False] | np.r_[False, same]]]
        np.add.at(marks, found, 1)
        np.add.at(marks, found + width, -1)
    return np.cumsum(marks[:-1]) > 0


def _levels(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, up to the first that tell all apart."""
    levels = [_ranked(symbols)]
    while levels[-1].max() + 1 < len(symbols):
        step, ranks = 1 << len(levels) - 1, levels[-1]
        behind = np.zeros(len(ranks), np.int64)
        behind[:-step] = ranks[step:] + 1
        levels[-1] = ranks.astype(np.int32)
        levels.append(_ranked(ranks * (len(ranks) + 1) + behind))
    return levels


def _splits(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in the suffix array, the range in which it splits an LCP interval."""
    before, after, open_ = [0] * len(lcp), [len(lcp)] * len(lcp), []
    depths = lcp.tolist()
    for place, depth in enumerate(depths):
        while open_ and depths[open_[-1]] > depth:
            after[open_.pop()] = place
        before[place] = open_[-1] if open_ else 0
        open_.append(place)
    return np.array(before, np.int64), np.array(after, np.int64)


def _squares(levels: list[np.ndarray], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square that the next word doesn't continue, for periods up to ``longest``."""
    place_of = levels[-1]
    suffixes = np.argsort(place_of)
    lcp = np.zeros(len(suffixes), np.int64)  # with the suffix before
    for power in reversed(range(len(levels) - 1)):
        ranks = levels[power]
        lcp[1:] += (ranks[suffixes[:-1] + lcp[1:]] == ranks[suffixes[1:] + lcp[1:]]).astype(np.int64) << power
    before, after = _splits(lcp)
    split = np.flatnonzero((lcp > 0) & (lcp <= longest))
    left = split - before[split] <= after[split] - split
    first, other = np.where(left, before[split], split), np.where(left, split, before[split])
    sizes, other_end = np.where(left, split, after[split]) - first, np.where(left, after[split], split)
    starts, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    block = np.cumsum(sizes) // AT_ONCE
    for part in np.split(np.arange(len(split)), np.flatnonzero(np.diff(block)) + 1):
        rows, owner = _ranges(first[part], sizes[part])
        suffix, period = suffixes[rows], lcp[split[part]][owner]
        low, high = other[part][owner], other_end[part][owner]
        for partner, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
            inside = (partner >= 0) & (partner < len(suffixes))
            place = place_of[np.where(inside, partner, 0)]
            inside &= (low <= place) & (place < high)
            starts.append(start[inside])
            periods.append(period[inside])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(hashes: np.ndarray, starts: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """Start, length and period of every run in the texts that begin at ``starts``; sorted, one row each."""
    # At least so many words of a run stand one period further on too.
    width = -(-least_words * (least_repeats - 1) // least_repeats)
    at = np.flatnonzero(_repeated(hashes, starts, width))
    if not len(at):
        return np.empty((0, 3), np.int64)
    text = np.searchsorted(starts, at, side="right")
    stretch = np.cumsum(np.r_[0, (np.diff(at) > 1) | (np.diff(text) > 0)])
    # Words of different stretches are different symbols, and each stretch ends with one of its own.
    words = _ranked(hashes[at])
    symbols = np.r_[stretch * (words.max() + 2) + words, (np.arange(stretch[-1] + 1) + 1) * (words.max() + 2) - 1]
    order = np.argsort(np.r_[stretch, np.arange(stretch[-1] + 1)], kind="stable")
    symbols, at = symbols[order], np.r_[at, np.full(stretch[-1] + 1, -1)][order]
    levels = _levels(symbols)
    start, period = _squares(levels, int(np.bincount(stretch).max()) // least_repeats)
    end = start + 2 * period
    for power in reversed(range(len(levels) - 1)):
        ranks, back = levels[power], start - (1 << power)
        start = np.where((back >= 0) & (ranks[np.maximum(back, 0)] == ranks[np.maximum(back, 0) + period]), back, start)
    long = end - start >= np.maximum(least_words, least_repeats * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    once = np.r_[True, (np.diff(start) > 0) | (np.diff(end) > 0)][:len(start)]
    runs = np.stack([at[start], end - start, period], axis=1)[once]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least_words: int = 24, least_repeats: int = 3) -> DataFrame:
    """Keeps one period of each run of at least ``least_words`` words and ``least_repeats`` periods.

    Returns all rows and columns of ``docs`` (text and any others) and adds n_words
    and runs (start, length and period in words, by start and period); columns of
    these names are replaced. A word goes if any run holds it behind its first
    period. Text that loses words becomes the others joined by one space, other
    text stays as it is. Null and blank texts have no words and no runs.
    """
    docs = in_short_batches(docs).drop("n_words", "runs")
    names = docs.columns

    def collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = raw_texts(batch)
            hashes, starts = hash_texts(texts)
            runs = find_runs(hashes, starts, least_words, least_repeats)
            owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
            edges = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(edges[:-1]) == 0
            new, found = batch.column("text").to_pylist(), [[] for _ in texts]
            for row, (start, length, period) in zip(owner.tolist(), runs.tolist(), strict=True):
                found[row].append({"start": start - int(starts[row]), "length": length, "period": period})
            for row in set(owner.tolist()):
                new[row] = b" ".join(itertools.compress(texts[row].split(), kept[starts[row]:starts[row + 1]].tolist())).decode()
            columns = [pa.array(new, pa.string()) if name == "text" else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.diff(starts)), pa.array(found, pa.list_(pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))))],
                names=[*names, "n_words", "runs"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(collapsed, f"{kinds}, n_words bigint, runs {RUNS}")
