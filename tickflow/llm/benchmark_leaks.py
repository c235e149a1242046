"""Finds passages of test sets in training texts with an FM-index over each shard of the corpus.

A shard is about a million words of documents. Its index is built where the texts
are read and is gone afterwards, so only the test phrases travel:

1. Words get numbers by the vocabulary of the phrases; no phrase holds any other
   word. Suffixes are sorted in pieces that overlap by a phrase less one word, so
   that copies of long texts don't make long comparisons.
2. The Burrows-Wheeler transform of the shard is kept in a wavelet matrix. All
   phrases are searched backwards at once, one word a step (Ferragina and
   Manzini, 2000; Claude and Navarro, 2012).
3. Occurrences are located by stepping back to the next suffix whose position was
   kept, and are merged into the spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.texts import in_short_batches, raw_texts, small_batches
from tickflow.session import work_dir

#: Consecutive words of a test text that count as a leak.
PHRASE = 10
#: Words of a piece, without the mark at its end.
PIECE = 63
#: Words that one index covers.
SHARD = 1 << 20
#: One in so many positions is kept.
SAMPLED = 16
#: Bytes of test texts that are sent to the executors at once.
BLOCK_BYTES = 32 << 20
#: Numbers of the end of a piece, and of words that no phrase holds.
END, OTHER = 0, 1
#: Lower-cases A-Z and turns every other ASCII character than digits and letters into a blank.
FOLDED = bytes(code if code >= 0x80 or re.match(rb"[0-9a-z]", bytes([code])) else 0x20 for code in
               (code + 0x20 if 0x41 <= code <= 0x5A else code for code in range(256)))


def words_of(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return text.translate(FOLDED).split()


class Phrases:
    """The windows of ``PHRASE`` words of test texts, by length and without repeats; a shorter text is one window."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]]):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set] = {}
        for item, text in items:
            words = [self.numbers.setdefault(word, len(self.numbers) + 2) for word in words_of((text or "").encode())]
            for start in range(max(len(words) - PHRASE, 0) + 1 if words else 0):
                found.setdefault(tuple(words[start:start + PHRASE]), set()).add(item)
        phrases = sorted(found, key=len)
        self.items = [sorted(item for item in found[phrase] if item is not None) for phrase in phrases]
        self.lengths = np.array([len(phrase) for phrase in phrases], np.int64)
        #: One row for each phrase, aligned to its last word.
        self.words = np.array([[OTHER] * (PHRASE - len(phrase)) + list(phrase) for phrase in phrases], np.int64).reshape(-1, PHRASE)


@dataclass
class Index:
    """FM-index of a row of word numbers."""

    ones: list[np.ndarray]
    zeros: list[int]
    last: np.ndarray
    kept: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, largest: int) -> Index:
        """Indexes pieces of ``PIECE`` words that each end with ``END``, by numbers up to ``largest``."""
        bits = max(int(largest).bit_length(), 1)
        per_key = 62 // bits
        key = words.astype(np.int64)
        open_ = words != END  # whether a piece goes on behind the words compared so far
        for step in range(1, per_key):
            behind = np.where(open_[:len(words) - step], words[step:], END) if step < len(words) else words[:0]
            key <<= bits
            key[:len(behind)] |= behind
            open_[:len(behind)] &= behind != END
        order, covered = np.argsort(key, kind="stable"), per_key
        piece_end = np.flatnonzero(words == END)
        left = piece_end[np.searchsorted(piece_end, np.arange(len(words)))] - np.arange(len(words))
        while covered <= PIECE:
            new = np.r_[False, key[order[1:]] != key[order[:-1]]]
            ranks = np.empty(len(words), np.int64)
            ranks[order] = np.cumsum(new) + 1
            behind = np.zeros(len(words), np.int64)
            behind[:-covered] = ranks[covered:]
            key = ranks * (len(words) + 2) + np.where(left >= covered, behind, 0)
            order = np.argsort(key, kind="stable")
            covered *= 2
        before = words[order - 1]
        kept = (before == END) | (order % SAMPLED == 0)
        ones, zeros, row = [], [], before
        for bit in range(bits):  # lowest first, so that the rows end up sorted by word
            set_ = (row >> bit & 1).astype(bool)
            ones.append(np.concatenate([np.zeros(1, np.int32), np.cumsum(set_, dtype=np.int32)]))
            zeros.append(len(row) - int(ones[-1][-1]))
            row = np.concatenate([row[~set_], row[set_]])
        return cls(ones, zeros, before, kept, order[kept])

    def step(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How many suffixes come before ``word`` followed by the suffix at ``row``."""
        for bit, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            rank = ones[row]
            row = np.where(word >> bit & 1, zeros + rank, row - rank)
        return row

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Number of a phrase and position, for each of its occurrences."""
        alive = np.arange(len(phrases.lengths))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.last))
        ended = [(alive[:0], low[:0], high[:0])]
        for done in range(PHRASE):
            word = phrases.words[alive, PHRASE - 1 - done]
            low, high = self.step(word, low), self.step(word, high)
            whole, more = (low < high) & (phrases.lengths[alive] == done + 1), (low < high) & (phrases.lengths[alive] > done + 1)
            ended.append((alive[whole], low[whole], high[whole]))
            alive, low, high = alive[more], low[more], high[more]
        phrase, low, high = (np.concatenate(part) for part in zip(*ended, strict=True))
        sizes = high - low
        row = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.repeat(phrase, sizes), self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Positions of the suffixes at ``row``."""
        row, position, steps = row.copy(), np.zeros(len(row), np.int64), 0
        number, waiting = np.cumsum(self.kept) - 1, np.arange(len(row))
        while len(waiting):
            here = self.kept[row[waiting]]
            found = waiting[here]
            position[found] = self.positions[number[row[found]]] + steps
            waiting, steps = waiting[~here], steps + 1
            row[waiting] = self.step(self.last[row[waiting]], row[waiting])
        return position


def occurrences(words: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Number of a phrase and position of its first word, for all occurrences in a row of word numbers."""
    shortest, stride = int(phrases.lengths[0]) if len(phrases.lengths) else PHRASE, PIECE - PHRASE + 1
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for start in range(0, len(words), SHARD // PIECE * stride):
        shard = words[start:start + SHARD // PIECE * stride + PHRASE - 1]
        first = np.arange(0, len(shard), stride)
        padded = np.concatenate([shard, np.full(PIECE, OTHER, shard.dtype)])
        pieces = padded[first[:, None] + np.arange(PIECE)]
        # A piece without enough words in a row that phrases hold can't have an occurrence.
        known = np.cumsum(np.pad(pieces != OTHER, ((0, 0), (1, 0))), axis=1)
        useful = (known[:, shortest:] - known[:, :-shortest] == shortest).any(axis=1)
        first, pieces = first[useful], pieces[useful]
        if len(first):
            row = np.pad(pieces, ((0, 0), (0, 1)), constant_values=END).ravel()
            phrase, at = Index.of(row, len(phrases.numbers) + 1).search(phrases)
            found.append((phrase, start + first[at // (PIECE + 1)] + at % (PIECE + 1)))
    phrase, at = (np.concatenate(part) for part in zip(*found, strict=True))
    return phrase, at


def _blocks(items: DataFrame) -> Iterator[list]:
    """Test texts in blocks of about ``BLOCK_BYTES``, by a hash of their words; most test sets are one block."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        yield items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()


def find_leaks(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Marks the words of each document that stand within ``PHRASE`` consecutive words of a test text.

    ``items`` has item_id and text. Returns all rows and columns of ``docs`` (text
    and any others) and adds n_words, leaks (spans of word numbers, apart from each
    other, ``until`` exclusive) and leaked_items (sorted ids as text); columns of
    these names are replaced. Words are compared in lower case, without
    punctuation. A test text of fewer words must occur as a whole. Null and blank
    texts have no words. Items without an id count for the spans only.

    Test sets above ``BLOCK_BYTES`` are searched in blocks, one pass over the
    documents each.
    """
    docs = in_short_batches(docs, 2000).drop("n_words", "leaks", "leaked_items")
    names = docs.columns
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    schema = f"{kinds}, n_words bigint, leaks array<struct<start:bigint,until:bigint>>, leaked_items array<string>"
    span = pa.struct({"start": pa.int64(), "until": pa.int64()})
    found, folder = docs, None
    for number, block in enumerate(_blocks(items.select(F.col("item_id").cast("string"), "text").filter("text is not null"))):
        if number:  # one block of phrases in memory at a time
            folder = folder or work_dir(spark, "leaks")
            found.write.parquet(f"{folder}/{number}")
            found = spark.read.schema(schema).parquet(f"{folder}/{number}")
        sent = spark.sparkContext.broadcast([tuple(row) for row in block])

        def marked(batches: Iterable[pa.RecordBatch], sent=sent, first=number == 0) -> Iterator[pa.RecordBatch]:
            phrases = Phrases(sent.value)
            for batch in small_batches(batches, limit=8 << 20):
                words, starts = [], np.zeros(batch.num_rows + 1, np.int64)
                for row, text in enumerate(raw_texts(batch)):
                    own = words_of(text)
                    starts[row + 1] = starts[row] + len(own) + 1
                    words.append(np.fromiter(map(phrases.numbers.get, own, repeat(OTHER)), np.int32, len(own)))
                    words.append(np.full(1, OTHER, np.int32))  # no phrase goes on in the next text
                phrase, at = occurrences(np.concatenate(words), phrases)
                edges = np.zeros(starts[-1] + 1, np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + phrases.lengths[phrase], -1)
                leaked = [set() for _ in range(batch.num_rows)]
                owner = np.searchsorted(starts, at, side="right") - 1
                for row, number in np.unique(np.stack([owner, phrase], axis=1), axis=0).tolist():
                    leaked[row].update(phrases.items[number])
                if not first:
                    for row, (spans, ids) in enumerate(zip(batch.column("leaks").to_pylist(), batch.column("leaked_items").to_pylist(), strict=True)):
                        leaked[row].update(ids)
                        for x in spans:
                            edges[starts[row] + x["start"]] += 1
                            edges[starts[row] + x["until"]] -= 1
                inside = np.cumsum(edges) > 0
                turns = np.flatnonzero(np.diff(np.r_[False, inside]))
                start, until = turns[::2], turns[1::2]
                owner = np.searchsorted(starts, start, side="right") - 1
                offsets = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
                spans = pa.StructArray.from_arrays([pa.array(start - starts[owner]), pa.array(until - starts[owner])], fields=list(span))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name) for name in names), pa.array(np.diff(starts) - 1), pa.ListArray.from_arrays(pa.array(offsets), spans),
                     pa.array([sorted(ids) for ids in leaked], pa.list_(pa.string()))],
                    names=[*names, "n_words", "leaks", "leaked_items"])

        found = found.mapInArrow(marked, schema)
    return found
