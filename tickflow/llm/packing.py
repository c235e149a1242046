"""Packing of tokenized documents into sequences of a fixed capacity.

Only the number of pieces of each length matters for a packing, and there are
at most ``capacity`` lengths, so the plan is made from that small histogram: the
longest piece left opens a sequence, and a single, pair or triple of lengths
that fills its gap exactly is looked up and used as often as the counts allow.
Where no such combination is left, the longest piece that fits goes in. Pieces
then find their place by their rank among the pieces of their length, which
Spark works out in two levels, so that no length is gathered in one task.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickflow.llm.texts import in_short_batches, small_batches
from tickflow.session import work_dir

#: How byte-level BPE splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


class ByteTokenizer:
    """Ids of a byte-level BPE tokenizer file, whose ids rank its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.path = path
        self.special = [token["content"] for token in spec["added_tokens"]]
        # Printable bytes stand for themselves in the file; the others follow from code point 256.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(byte): byte for byte in plain}
        letters |= {chr(256 + k): byte for k, byte in enumerate(x for x in range(256) if x not in plain)}
        ranks = {bytes(letters[c] for c in token): number for token, number in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.merges = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> np.ndarray:
        """Token ids; a special token written out in the text counts as that token."""
        if any(token in text for token in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.merges.encode_ordinary(text), np.uint32)


@lru_cache(2)
def tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, loaded once in each process."""
    return ByteTokenizer(path)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, keep_ids: bool = True) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut where longer than ``capacity``.

    The first piece of a cut document takes what is left over, the others are
    full. ``ids`` holds little-endian 32-bit ids, or null without ``keep_ids``.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_file).encode
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                    data = ids[start:end].tobytes()
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(data), data if keep_ids else None))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return in_short_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


class ExactFills:
    """Single lengths, pairs and triples by their sum; the fewest and longest come first.

    Counts only fall while sequences are planned, so a combination that has run out
    never comes back: it leaves its list, and each sum goes through its list once.
    """

    def __init__(self, lengths: Iterable[int]):
        self.lengths = sorted(lengths)
        self.known = set(self.lengths)
        self.pairs: dict[int, list[tuple[int, int]]] = {}
        self.tried: Counter[int] = Counter()

    def _pair(self, total: int, free: np.ndarray, third: int = 0) -> tuple[int, int] | None:
        """The pair with the longest piece; the count of a third piece must allow for it too."""
        if total not in self.pairs:
            self.pairs[total] = [(x, total - x) for x in self.lengths if x < total <= 2 * x and total - x in self.known]
        pairs = self.pairs[total]
        while pairs and not (free[pairs[-1][0]] > (2 * pairs[-1][0] == total) and free[pairs[-1][1]]):
            pairs.pop()
        return next((pair for pair in reversed(pairs) if all(free[x] >= (*pair, third).count(x) for x in pair)), None)

    def find(self, total: int, free: np.ndarray) -> tuple[int, ...] | None:
        """One to three lengths that sum to ``total``, of which ``free`` counts the pieces left."""
        if free[total]:
            return (total,)
        if pair := self._pair(total, free):
            return pair
        while self.tried[total] < len(self.lengths):
            longest = self.lengths[-1 - self.tried[total]]
            if longest < total and free[longest] and (pair := self._pair(total - longest, free, longest)):
                return (longest, *pair)
            self.tried[total] += 1
        return None


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Lengths that share a sequence, and how many such sequences, for ``counts`` pieces of each length."""
    left, plan = counts.astype(np.int64).copy(), []
    fills = ExactFills(np.flatnonzero(left).tolist())
    for longest in range(capacity, 0, -1):
        while left[longest] > 0:
            free, lengths, gap = left.copy(), [longest], capacity - longest
            free[longest] -= 1
            while gap:
                more = fills.find(gap, free)
                if not more:
                    fitting = np.flatnonzero(free[:gap + 1])
                    if not len(fitting):
                        break
                    more = (int(fitting[-1]),)
                lengths += more
                np.subtract.at(free, list(more), 1)
                gap -= sum(more)
            uses = Counter(lengths)
            times = min(int(left[x]) // n for x, n in uses.items())
            for x, n in uses.items():
                left[x] -= n * times
            plan.append((times, lengths))
    return plan


def _places(plan: list[tuple[int, list[int]]], capacity: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: which ranks of a length go where."""
    rows, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length, ...) no longer than ``capacity``.

    Every row gets a place of its own, repeated rows and null ids too; an empty
    table gives an empty result. Sequences are filled from offset 0 without gaps.
    """
    folder = work_dir(spark, "pieces")
    pieces.write.parquet(folder)
    pieces = spark.read.schema(pieces.schema).parquet(folder)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).alias("part")
    sizes = pieces.groupBy("length", part).agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():  # at most one row for each length
        counts[length] = n
    places = _places(plan_sequences(counts, capacity), capacity)
    keys = places[:, 0] << 40 | places[:, 1]

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.select("*", part).withColumn("rank", F.row_number().over(within) - 1).join(firsts, ["length", "part"])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "rank"))
            row = places[np.searchsorted(keys, length << 40 | rank, side="right") - 1]
            kept = [name for name in batch.schema.names if name != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                names=[*kept, "sequence_id", "offset"])

    names = pieces.columns
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.select(*names, (F.col("first") + F.col("rank")).alias("rank")).mapInArrow(
        place, f"{kinds}, sequence_id long, offset long")
