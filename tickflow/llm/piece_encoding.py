"""Encoding and decoding of text with a SentencePiece model of the merge (BPE) type.

Two pieces are compatible if their joined text encodes to just these two. A
sequence of pieces is the encoding of its text exactly if all neighbours are
compatible, so each prefix of a text has one possible last piece: the one that
ends there and is compatible with the last piece of the prefix before it. An
automaton finds the pieces that end at each place; the table of last pieces,
read from the end, gives the ids. No piece reaches over the start of a word or
from a letter to a sign after it, so texts are split there, and frequent parts
remembered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tickflow.llm.texts import Memo, in_short_batches, small_batches

#: Stands for a blank in pieces.
MARK = "▁"
#: Digits with a meaning of their own, such as superscripts, count as signs.
LETTER, DIGIT = r"[^\W\d_²]", r"[\d_²]"
WORDS = re.compile(f"{MARK}*{LETTER}+|{MARK}*(?:[^\\w{MARK}\n]+|{DIGIT}+)+{LETTER}*|{MARK}+|\n")
NORMAL, BYTE = 1, 6


class PieceModel:
    """A merge-type model without text normalization and with bytes for unknown characters."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        self.pieces = [piece.piece for piece in model.pieces]
        normal = {piece.piece: number for number, piece in enumerate(model.pieces) if piece.type == NORMAL}
        self.bytes = {int(piece.piece[1:-1], 16): number for number, piece in enumerate(model.pieces) if piece.type == BYTE}
        self.byte_of = {number: byte for byte, number in self.bytes.items()}
        if (model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or not rules.add_dummy_prefix
                or rules.remove_extra_whitespaces or len(self.bytes) != 256
                or not all(len(WORDS.findall(piece)) == 1 for piece in normal)
                or not {c for piece in normal for c in piece} <= normal.keys()):
            raise ValueError(f"{path} is not a merge-type model of the supported kind")
        self.ids, self.scores = normal, {piece: model.pieces[number].score for piece, number in normal.items()}
        self.names = list(map(str, range(len(self.pieces))))
        self.text_of = {self.names[number]: piece for piece, number in normal.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, number in normal.items():
            if len(piece) > 1:
                self.automaton.add_word(piece, (number, len(piece), self._row(number)))
        self.automaton.make_automaton()
        # Memos hold strings and numbers only, which Python's garbage collector needn't visit.
        self.rows = Memo(lambda character: self._row(normal.get(character, -1)))
        self.compatible = Memo(self._compatible, 600_000)
        self.decimal = Memo(lambda word: ",".join(map(self.names.__getitem__, self._encode_word(word))), 200_000)
        self.decoded = Memo(self._decode_word, 200_000)

    def _row(self, number: int) -> int:
        """Where the pairs that begin with a piece start; 0 for a start or an unknown character."""
        return (number + 1) * len(self.pieces)

    def _merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging: the best score first, then the leftmost."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.ids]
            if not pairs:
                return parts
            _, k = min(pairs)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _compatible(self, pair: int) -> bool:
        """Whether a piece may follow another; ``pair`` is the row of the first plus the number of the second."""
        before, number = divmod(pair, len(self.pieces))
        texts = [self.pieces[x] for x in (before - 1, number) if x >= 0]
        return self._merge("".join(texts)) == texts

    def _encode_word(self, word: str) -> list[int]:
        """Ids of a word: the table of last pieces, filled forwards and read backwards.

        A prefix that no longer piece can end ends in its last character.
        """
        last, size, compatible = [0, *map(self.rows.__getitem__, word)], [1] * (len(word) + 1), self.compatible
        for end, (number, length, row) in self.automaton.iter(word):
            end += 1
            if size[end] == 1 and compatible[last[end - length] + number]:
                last[end], size[end] = row, length
        ids, end, n = [], len(word), len(self.pieces)
        while end:
            if last[end]:
                ids.append(last[end] // n - 1)
            else:
                ids.extend(self.bytes[byte] for byte in reversed(word[end - 1].encode()))
            end -= size[end]
        return ids[::-1]

    def _decode_word(self, ids: str) -> str:
        """Text of decimal ids joined by commas, blanks still marked."""
        numbers = ids.split(",")
        try:
            return "".join(map(self.text_of.__getitem__, numbers))
        except KeyError:  # some are bytes
            return self._text(list(map(int, numbers)))

    def _text(self, ids: list[int]) -> str:
        """Text of ids, blanks still marked; bytes that are no UTF-8 become U+FFFD."""
        parts, data = [], bytearray()
        for number in [*ids, None]:
            if number in self.byte_of:
                data.append(self.byte_of[number])
                continue
            if data:
                parts.append(data.decode(errors="replace"))
                data.clear()
            if number is not None:
                parts.append(self.pieces[number])
        return "".join(parts)

    def split(self, text: str) -> list[str]:
        """Words that encode on their own; empty text has none."""
        return WORDS.findall(MARK + text.replace(" ", MARK)) if text else []

    def encode(self, text: str) -> list[int]:
        return [int(x) for word in self.split(text) for x in self.decimal[word].split(",")]

    def decode(self, ids: list[int]) -> str:
        return self._text(ids).removeprefix(MARK).replace(MARK, " ")


@lru_cache(2)
def model(path: str) -> PieceModel:
    """The model of a file, loaded once in each process."""
    return PieceModel(path)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids) of every row; null text has no ids."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(model_file)
        for batch in small_batches(batches):
            ids = [pieces.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return in_short_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) of rows (doc_id, ids); null ids give empty text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(model_file)
        for batch in batches:
            texts = [pieces.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """One row for each document, with digests of its ids and of the text decoded from them.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by commas) and
    decoded_sha256 (UTF-8). Null text counts as empty. Ids go from encoder to
    decoder word by word, so that texts of any length take little memory.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(model_file)
        for batch in small_batches(batches):
            counts, digests = [], ([], [])
            for text in batch.column("text").to_pylist():
                ids = list(map(pieces.decimal.__getitem__, pieces.split(text or "")))
                decoded = "".join(map(pieces.decoded.__getitem__, ids)).removeprefix(MARK).replace(MARK, " ")
                joined = ",".join(ids)
                counts.append(joined.count(",") + 1 if ids else 0)
                for found, value in zip(digests, (joined, decoded), strict=True):
                    found.append(hashlib.sha256(value.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), *map(pa.array, digests)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return in_short_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
