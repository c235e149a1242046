"""Words and word windows of Arrow text batches, hashed with numpy.

A word is a run of bytes other than the ASCII blanks (space and \\t..\\r), which
is what ``bytes.split()`` yields on UTF-8 text. Words are hashed to 64 bits
through a bounded memo, so that frequent words cost one dictionary lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

#: Odd multiplier of the polynomial window hash.
BASE = 0x9E3779B97F4A7C15


class Memo(dict):
    """Results of ``make`` by key; keeps the ``limit`` to 2 * ``limit`` latest keys."""

    def __init__(self, make: Callable, limit: int = 50_000):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


WORD_HASHES = Memo(xxhash.xxh3_64_intdigest)


def in_short_batches(docs: DataFrame, rows: int = 500) -> DataFrame:
    """The same table, in a session that hands at most ``rows`` rows to Python at once.

    Both sides of that exchange keep buffers as large as the largest batch, and
    the default of 10,000 rows is meant for rows without texts.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    return docs


#: Bytes of a stored table whose texts one part holds in memory.
PART_BYTES = 8 << 20


def parts_of(docs: DataFrame) -> int:
    """Parts to deal the words of ``docs`` into: as many as its size asks for, and two for each shuffle partition at least."""
    stored = int(str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(stored, 1 << 50) // PART_BYTES)


def spare_name(docs: DataFrame, name: str) -> str:
    """``name``, or one like it that is no column of ``docs``."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(column)
        sizes = np.asarray(pc.fill_null(pc.binary_length(text), 0))
        block = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """UTF-8 bytes of each text; null is empty."""
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))


def hash_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in a row, and where each text starts (with the end)."""
    parts = [word_hashes(text.split()) for text in texts]
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(part) for part in parts], out=starts[1:])
    return (np.concatenate(parts) if parts else np.empty(0, np.uint64)), starts


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` word hashes; empty if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for offset in range(1, size):
        total *= np.uint64(BASE)
        total += hashes[offset:offset + n]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    total ^= total >> np.uint64(32)
    return total


def share_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Part from 0 to ``parts`` - 1 that a hash belongs to, by its upper bits."""
    return ((hashes >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int32)


def pack(values: np.ndarray) -> bytes:
    """Bytes by place value, so that small numbers compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes() if len(values) else b""


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


#: Columns of dealt(): entries of one part, packed by owner.
DEALT = "part int, owners binary, counts binary, keys binary, places binary"


def dealt(part: np.ndarray, owner: np.ndarray, keys: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Entries (owner, key, place) as one row for each part that any belongs to.

    A row holds arrays, so that a shuffle moves a few large rows and not one for
    each word. Entries of a part keep their order.
    """
    order = np.argsort(part.astype(np.uint16) if len(part) and part.max() < 1 << 16 else part, kind="stable")
    part, owner, keys, places = part[order], owner[order], keys[order], places[order]
    rows = []
    edges = np.r_[np.flatnonzero(np.r_[True, part[1:] != part[:-1]]), len(part)] if len(part) else np.zeros(1, int)
    for start, end in zip(edges, edges[1:], strict=False):
        own = owner[start:end]
        first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        counts = np.diff(np.r_[first, len(own)]).astype(np.int32)
        rows.append((int(part[start]), pack(own[first]), pack(counts), keys[start:end].tobytes(),
                     pack(places[start:end].astype(np.int32))))
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["part", "owners", "counts", "keys", "places"])


def gathered(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owners, keys and places of all entries in rows made by dealt()."""
    columns = {name: table.column(name).to_pylist() for name in ("owners", "counts", "keys", "places")}
    owners = [np.repeat(unpack(a, np.int64), unpack(b, np.int32)) for a, b in zip(columns["owners"], columns["counts"], strict=True)]
    return (np.concatenate([np.empty(0, np.int64), *owners]),
            np.frombuffer(b"".join(columns["keys"]), kind),
            np.concatenate([np.empty(0, np.int32), *(unpack(x, np.int32) for x in columns["places"])]))
