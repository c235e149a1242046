"""Personal data in text: strict patterns, and looser spans that boosted trees accept.

The strict patterns always count. Generators propose further, overlapping spans:
addresses with written-out signs, numbers with other separators or without a
country code, and secrets such as passwords and keys. Boosted trees judge a span
by its format and by what surrounds it, and the best of overlapping spans is taken
if it reaches the threshold of its kind.

The trees learn from the corpus itself. Right are strict matches rewritten in the
loose notations, and values that are called a password or a key, also without that
name. Wrong are spans that can't be personal: the end of a sentence in place of a
domain, a bad check sum, dates, versions and amounts, words joined by hyphens. Any
other proposal may be either and teaches nothing. A threshold is the lowest that is
right often enough on all documents that the trees haven't learnt from.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.boosting import BoostedTrees
from tickflow.llm.texts import in_short_batches, small_batches

#: Kinds with a strict pattern, and all that are looked for.
KINDS = ["email", "ip", "card", "phone"]
ALL_KINDS = [*KINDS, "secret"]
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

#: Looser notations by kind. A number may start at any of its groups, so proposals overlap.
LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}(?: ?@ ?| ?[\[(]at[\])] ?| at )[\w-]{1,63}(?:(?: ?\. ?| ?[\[(]dot[\])] ?| dot )[\w-]{2,63})+"),
    "card": re.compile(r"(?<![\w.])(?=([0-9]{4}(?:[ ./_-]{0,2}[0-9]{4}){3}(?![\w])))"),
    # Dates aren't proposed.
    "phone": re.compile(r"(?<![\w.+])(?![0-9]{4}[./-][01]?[0-9][./-])(?=((?:\(?[0-9]{1,5}\)?[ ./-]{0,2}){1,5}[0-9]{2,5}(?![\w:])))"),
}
#: Words before a span that tell what follows, as a feature.
HINTS = re.compile(r"(?i)\b(?:tel|phone|call|fax|mobile|mail|contact|write|card|visa|pay)\w*\W*$")
#: Words before a number that isn't personal.
OTHERWISE = re.compile(r"(?i)(?:\b(?:version|license|page|chapter|section|isbn|no|id|token|key)\b\W*|[=#$€£]\W*)$")
#: A name that says that a secret follows, and the value behind it.
NAMED = re.compile(r"(?i)(?:token|secret|passw(?:or)?d|pwd|passphrase|credential|api[_-]?key|access[_-]?key)\w{0,20}[\"']?\s{0,3}[:=]\s{0,3}[\"']?([^\s\"',;<>]{6,200})")
#: Long runs of letters and digits.
RUN = re.compile(r"(?<![\w/+=-])[A-Za-z0-9_/+-]{16,200}(?![\w/+-])")
#: Ends of domains that a loosely written address may have.
DOMAINS = "com org net edu gov io co info biz dev app me us uk de fr es it nl eu ch at be pl ru cn jp in br au ca test example".split()
#: Numbers that aren't personal, by form; a digit stands for any.
IMPERSONAL = ["2024-03-05 10", "05.03.2024", "12.345.678", "1.204.3301", "978-3-16-148410-0", "1000000.55", "3/4/2023 12"]
#: Most documents with proposals that the trees learn from.
MOST_DOCUMENTS = 5000
#: What most texts with a strict match hold, for Spark to find them by.
LIKELY = r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]|\+[0-9][ ().0-9-]{6}|[0-9]{4}(?:[ -]?[0-9]{4}){3}|(?i)(token|secret|passw|key)\w*[\"']?\s*[:=]"
PRECISION = 0.99
#: Steps of probability in which spans are counted to find the threshold.
STEPS = 10_000
SPANS = "array<struct<kind: string, start: int, end: int, strict: boolean>>"


def luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts twice."""
    doubled = [sum(divmod(2 * int(x), 10)) for x in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Goes from one @ to the next, so that a long run of letters is read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind and place; spans of one kind don't overlap."""
    spans = [("email", *span) for span in _emails(text)] if "@" in text else []
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))]
        for found in CARD.finditer(text):
            digits = found[0].replace(" ", "").replace("-", "") if found.end() - found.start() > 15 else ""
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *found.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Spans that might be personal data in a looser notation."""
    spans = []
    if "@" in text or " at " in text or "at)" in text or "at]" in text:
        spans += [("email", *m.span()) for m in LOOSE["email"].finditer(text)]
    if DIGIT.search(text):
        for kind in ("card", "phone"):
            spans += [(kind, *m.span(1)) for m in LOOSE[kind].finditer(text) if len(DIGIT.findall(m[1])) >= 7]
        spans += [("secret", *m.span()) for m in RUN.finditer(text) if DIGIT.search(m[0]) and re.search("[A-Za-z]", m[0])]
    if "=" in text or ":" in text:
        spans += {("secret", *m.span(1)) for m in NAMED.finditer(text)} - {*spans}
    return spans


def describe(text: str, kind: str, start: int, end: int) -> list[float]:
    """Features of the format and the surroundings of a span."""
    span, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 1]
    groups, letters = re.findall("[0-9]+", span), re.findall("[A-Za-z]+", span)
    digits = "".join(groups)
    return [
        ALL_KINDS.index(kind), len(span), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        len({*re.sub(r"\w", "", span)}), "(" in span, "@" in span, span.count("."), len(re.split(r"\W+", span)[-1]),
        re.split(r"\W+", span)[-1].lower() in DOMAINS, bool(re.search(r"\. ?[A-Z][a-z]", span)),
        bool(digits) and luhn(digits), bool(HINTS.search(before)), bool(OTHERWISE.search(before)),
        before[-1:].isspace() or not before, after.isspace() or not after, after.isalnum(), before[-1:] in "\"'=/",
        len(groups) + len(letters), max(map(len, letters), default=0), len({*span}) / len(span), len(digits) / len(span),
        len(re.findall("[aeiouAEIOU]", span)) / len(span), bool(NAMED.search(text[max(0, start - 40):end])),
    ]


def _impersonal(text: str, kind: str, start: int, end: int) -> bool:
    """Whether a proposal can't be personal data, whatever it is."""
    span = text[start:end]
    if kind == "email":  # "we met at noon. Then"
        return bool(re.search(r"\. ?[A-Z][a-z]", span)) or re.split(r"\W+", span)[-1].lower() not in DOMAINS
    if kind == "card":
        return not luhn("".join(DIGIT.findall(span)))
    return kind == "phone" and bool(OTHERWISE.search(text[max(0, start - 24):start]))


def _variants(text: str, kind: str, start: int, end: int, turn: int) -> Iterator[tuple[str, str, int]]:
    """Other texts in place of a span that is personal: (kind, text, 1 if that is personal too)."""
    span = text[start:end]
    if kind == "email":
        span = re.sub("[0-9]+", "n", span) if turn % 2 else span
        short = re.sub(r"@.*[.](?=.*[.])", "@", span)  # the last two parts of the domain
        yield kind, (short if turn % 3 else span).replace("@", " at ").replace(".", " dot "), 1
        yield kind, (span if turn % 3 else short).replace("@", [" at ", " [at] ", " @ "][turn % 3]), 1
    elif kind == "card":
        digits = re.sub("[ -]", "", span)
        yield kind, [".", "  ", "/"][turn % 3].join(digits[k:k + 4] for k in range(0, len(digits), 4)), 1
    elif kind == "phone":
        yield kind, re.sub(r"^\+[0-9]{1,3}[ .-]*", "", span) if turn % 2 else re.sub("[ .-]+", "/", span.lstrip("+")), 1
        yield kind, re.sub("[0-9]", lambda m: str((int(m[0]) + turn) % 10), IMPERSONAL[turn % len(IMPERSONAL)]), 0
    elif kind == "secret":
        yield kind, span.upper() if turn % 2 else span, 1
        words = re.findall("[A-Za-z]{2,}", text)[:4] or ["word"]
        yield kind, "-_/"[turn % 3].join([*words, str(turn % 3000)]), 0


def _learn(texts: list[str]) -> tuple[list[list[float]], list[int]]:
    """Described spans of some texts, and 1 for those that stand for personal data."""
    features, labels = [], []
    for text in texts:
        strict, turn = strict_spans(text), zlib.crc32(text.encode())
        named = [("secret", *m.span(1)) for m in NAMED.finditer(text) if DIGIT.search(m[1])]
        for span in proposals(text):
            if not any(a < span[2] and span[1] < b for _, a, b in strict) and _impersonal(text, *span):
                features.append(describe(text, *span))
                labels.append(0)
        for span in named:
            features.append(describe(text, *span))
            labels.append(1)
        for kind, start, end in strict + named:
            # A secret's other texts stand without the name before it.
            before = NAMED.sub("", text[max(0, start - 40):end])[-40:] if kind == "secret" else text[max(0, start - 40):start]
            for _, new, personal in _variants(text[max(0, start - 40):end + 40], kind, start - max(0, start - 40), end - max(0, start - 40), turn):
                features.append(describe(before + new + text[end:end + 40], kind, len(before), len(before) + len(new)))
                labels.append(personal)
    return features, labels


@dataclass
class SpanModel:
    """Trees, and for each kind the least probability of a span that counts."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def further(self, text: str, strict: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Accepted proposals that overlap neither a strict span nor a better one."""
        spans = [x for x in proposals(text) if not any(a < x[2] and x[1] < b for _, a, b in strict)]
        if not spans:
            return []
        sure = self.trees.predict(np.array([describe(text, *x) for x in spans], float))
        taken = []
        for p, (kind, start, end) in sorted(zip(sure.tolist(), spans, strict=True), key=lambda x: (-x[0], x[1][1] - x[1][2], x[1])):
            if p >= self.thresholds.get(kind, 2) and not any(a < end and start < b for _, a, b in taken):
                taken.append((kind, start, end))
        return taken


def train(docs: DataFrame, most: int = MOST_DOCUMENTS, precision: float = PRECISION) -> SpanModel | None:
    """A model whose trees learn from about ``most`` documents, and whose thresholds are set on all others.

    The documents are chosen by a hash from one half of those with digits, an @ or an
    "at"; up to half of them look like they hold personal data, however rare that is.
    None if they hold nothing personal or nothing else to tell it from; then only
    strict patterns count.
    """

    def fit(table: pa.Table) -> pa.Table:
        x, y = _learn(sorted(table.column("text").to_pylist()))
        return pa.table({"trees": [pickle.dumps(BoostedTrees().fit(np.array(x, float), np.array(y)) if 0 < sum(y) < len(y) else None)]})

    # Copies of a text are on one side of the split, but chosen by their ids, so that none of them crowds out the rest.
    own = F.xxhash64(*(name for name in ("doc_id", "text") if name in docs.columns))
    marked = docs.select("text", own.alias("own")).filter(F.col("text").rlike(r"[0-9@]| at |[(\[]at[)\]]"))
    marked = marked.withColumn("likely", F.col("text").rlike(LIKELY))
    half = F.xxhash64("text").bitwiseAND(F.lit(1)) == 0
    counts = {likely: n for likely, n in marked.filter(half).groupBy("likely").count().collect()}
    least = F.when(F.col("likely"), most / 2 / max(counts.get(True, 0), 1)).otherwise(most / 2 / max(counts.get(False, 0), 1))
    learnt = half & (F.pmod("own", F.lit(1 << 30)) / F.lit(float(1 << 30)) < least)
    row = marked.filter(learnt).select("text").groupBy().applyInArrow(fit, "trees binary").first()
    trees = pickle.loads(row[0]) if row else None
    return trees and SpanModel(trees, _thresholds(marked.filter(~learnt).select("text"), trees, precision))


def _thresholds(docs: DataFrame, trees: BoostedTrees, precision: float) -> dict[str, float]:
    """For each kind, the least probability, from a half, above which ``precision`` of the spans are right, if there is one."""

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            x, y = _learn(batch.column("text").to_pylist())
            if y:
                x = np.array(x, float)
                step = np.minimum(trees.predict(x) * STEPS, STEPS - 1).astype(np.int64) + STEPS * x[:, 0].astype(np.int64)
                n, right = np.bincount(step), np.bincount(step, np.array(y)).astype(np.int64)
                used = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used]), pa.array(right[used])], names=["step", "n", "good"])

    counts = in_short_batches(docs).mapInArrow(scores, "step long, n long, good long").groupBy("step").agg(F.sum("n"), F.sum("good")).collect()
    least = {}
    for place, kind in enumerate(ALL_KINDS):
        own = sorted(((step % STEPS, n, good) for step, n, good in counts if step // STEPS == place), reverse=True)
        total = right = 0
        for (_, n, good), (below, *_) in zip(own, [*own[1:], (-1,)], strict=False):
            total, right = total + n, right + good
            if right >= precision * total:
                least[kind] = max(0.5, (below + 1) / STEPS)  # down to where the next spans lie
    return least


def _all_spans(text: str, model: SpanModel | None) -> list[tuple[str, int, int, bool]]:
    strict = strict_spans(text)
    spans = [(*span, True) for span in strict] + [(*span, False) for span in (model.further(text, strict) if model else [])]
    return sorted(spans, key=lambda x: (ALL_KINDS.index(x[0]), x[1], x[2]))


def _with_column(docs: DataFrame, name: str, kind: str, make: Callable[[str | None], object], arrow: pa.DataType) -> DataFrame:
    """``docs`` with a column made from the text, in place of one of that name."""
    names = [x for x in docs.columns if x != name or name == "text"]
    kept = in_short_batches(docs).select(*names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            made = pa.array([make(text) for text in batch.column("text").to_pylist()], arrow)
            columns = {**dict(zip(names, batch.columns, strict=True)), name: made}
            yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])

    kinds = {**dict(kept.dtypes), name: kind}
    return kept.mapInArrow(run, ", ".join(f"`{x}` {y}" for x, y in kinds.items()))


def find(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``docs`` with ``spans``: personal data by kind and start, in code points, end exclusive.

    Null text has none. Every row keeps its place, repeated ones too.
    """
    fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]
    make = lambda text: [dict(zip(("kind", "start", "end", "strict"), x, strict=True)) for x in _all_spans(text or "", model)]
    return _with_column(docs, "spans", SPANS, make, pa.list_(pa.struct(fields)))


def redact(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind, as in [EMAIL]; null text stays null."""

    def clean(text: str | None) -> str | None:
        parts, free = [], 0
        for start, end, kind in sorted((start, end, kind) for kind, start, end, _ in _all_spans(text or "", model)):
            if start >= free:
                parts += [text[free:start], f"[{kind.upper()}]"]
            free = max(free, end)
        return "".join([*parts, text[free:]]) if parts else text

    return _with_column(docs, "text", "string", clean, pa.string())


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
