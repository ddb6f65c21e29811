"""Personal data in whole texts: patterns for four kinds, and a trained tagger for what they miss.

The patterns find well-formed e-mail and IP addresses, card and phone numbers.
The tagger learns from the spans that the patterns label in a bounded sample of
texts, in which rare kinds have a place too, also in made-up spellings that no pattern covers, such as ``name at host
dot com`` or a phone number without its plus; it only adds spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.columns import add_columns, drawn, own_names
from tillflow.llm.span_tagger import SpanTagger, character_classes

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, number of the kind, end

# Written so that no place is tried twice, however long a run of digits or letters is.
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Every spelling of the four kinds has one of these.
_EVIDENCE = re.compile(r"[0-9@]|\b(?:at|dot)\b")


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _valid(kind: int, value: str) -> bool:
    """Whether the numbers in a value can belong to its kind."""
    if kind == 1:
        return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in re.findall("[0-9]+", value))
    digits = _digits(value) if kind else ""
    return not kind or (14 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else 10 <= len(digits) <= 15)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        if at > free and text[at - 1] in _NAME and (host := _HOST.match(text, at + 1)):
            start = at - 1
            while start > free and text[start - 1] in _NAME:
                start -= 1
            yield start, host.end()
            free = host.end()
        at, free = text.find("@", at + 1), max(free, at + 1)


def base_spans(text: str) -> list[Span]:
    """Well-formed spans, leftmost and not overlapping within a kind, by start and then kind.

    A match that fails its check (a part over 255, a wrong check digit or number
    of digits) is dropped whole.
    """
    found = [(start, 0, end) for start, end in _emails(text)]
    for kind, pattern in enumerate((_IP, _CARD, _PHONE), 1):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return sorted(found)


def _respelled(kind: int, value: str, draw: np.random.Generator) -> str:
    """The same kind of data with other letters and digits, half the time in a spelling without a pattern."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    value = re.sub("[0-9]", lambda _: str(draw.integers(10)), value)
    if kind == 0:
        name, host = value.split("@")[:2]
        value = "".join(letters[draw.integers(26)] if c.isalpha() else c for c in name) + "@" + host
        if draw.random() < 0.5:
            at, dot = [(" at ", " dot "), ("(at)", "."), ("[at]", "[dot]"), (" @ ", ".")][draw.integers(4)]
            value = value.replace("@", at).replace(".", dot)
    if kind == 3 and draw.random() < 0.5:
        value = re.sub(r"^\+[0-9]+[ -]?", "", value)
    return value


def train_tagger(texts: list[str], window: int = 64, n: int = 6_000, steps: int = 500, seed: int = 0) -> SpanTagger | None:
    """A tagger for the four kinds, from texts and the spans that the patterns label in them.

    None where the texts hold no span or nothing else: there is nothing to learn from.

    A third of the ``n`` windows hold a labelled span, spelled anew; the others
    are plain text, half of them around digits that are no personal data.
    """
    draw, spans, plain, odd = np.random.default_rng(seed), [[] for _ in KINDS], [], []
    for text in texts:
        own, free = base_spans(text), 0
        for start, kind, end in own:
            spans[kind].append(text[start:end])
            free = max(free, end)
        clean = [text] if not own else [text[: own[0][0]], text[free:]]
        plain += [part for part in clean if part]
        odd += [part[max(0, m.start() - 30) : m.end() + 30] for part in clean for m in re.finditer(r"\S*[0-9@]\S*", part)]
    held = [kind for kind in range(len(KINDS)) if spans[kind]]
    if not plain or not held:
        return None
    tagger = SpanTagger(len(KINDS), seed)
    classes, tags = np.zeros((n, window), np.int16), np.zeros((n, window), np.int64)
    for row in range(n):
        text = plain[draw.integers(len(plain))]
        cut = int(draw.integers(max(1, len(text) - window)))
        text, marks = text[cut : cut + window], np.zeros(window, np.int64)
        if row % 3 == 0:
            kind = held[draw.integers(len(held))]
            value = _respelled(kind, spans[kind][draw.integers(len(spans[kind]))], draw)
            at = text.find(" ", int(draw.integers(max(1, window - len(value))))) + 1
            text = f"{text[:at]}{value} {text[at:]}"[:window]
            marks[at : at + len(value)] = kind + 1
        elif row % 3 == 1 and odd:
            part = odd[draw.integers(len(odd))]
            cut = int(draw.integers(max(1, len(part) - window)))
            text = part[cut : cut + window]
        classes[row, : len(text)] = character_classes(text)
        tags[row] = marks
    tagger.train(classes, tags, steps)
    return tagger


def added_spans(text: str, tags: np.ndarray, base: list[Span], least: int = 7) -> list[Span]:
    """Runs of one tag that no span of ``base`` touches and whose numbers are valid.

    Shorter runs than ``least`` characters are left out.
    """
    if not tags.any():
        return []
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    found = []
    for start, end in zip(edges.tolist(), edges[1:].tolist(), strict=False):
        own = text[start:end]
        start, end = start + len(own) - len(own.lstrip()), end - len(own) + len(own.rstrip())
        if tags[min(start, len(tags) - 1)] and end - start >= least and _EVIDENCE.search(text, start, end):
            kind = int(tags[start]) - 1
            if _valid(kind, text[start:end]) and not any(a < end and b > start for a, _, b in base):
                found.append((start, kind, end))
    return found


def _texts_with(texts: DataFrame, kinds: list[int], most: int) -> DataFrame:
    """Up to ``most`` texts that hold a pattern span, for each of the kinds."""

    def prepare():
        def compute(own: list[str]) -> list[pa.Array]:
            held = [sorted({kind for _, kind, _ in base_spans(text)}.intersection(kinds)) for text in own]
            return [pa.array(held, pa.list_(pa.int32()))]

        return compute

    held = add_columns(texts, ["text"], [T.StructField("kinds", T.ArrayType(T.IntegerType()))], prepare)
    held = held.select("text", F.explode("kinds").alias("kind"))
    order = Window.partitionBy("kind").orderBy(F.xxhash64("text"))
    return held.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= most).select("text")


def training_texts(docs: DataFrame, most: int, least: int = 30) -> list[str]:
    """``most`` texts drawn by a hash of their content, and more for each kind that fewer than ``least`` of them hold."""
    texts = docs.where("text is not null").select("text")
    chosen = [row.text for row in drawn(texts, F.xxhash64("text"), most).collect()]
    held = Counter(kind for text in chosen for kind in {kind for _, kind, _ in base_spans(text)})
    rare = [kind for kind in range(len(KINDS)) if held[kind] < least]
    if rare and len(chosen) == most:
        chosen += [row.text for row in _texts_with(texts, rare, least).collect()]
    return chosen


def find_personal_data(docs: DataFrame, max_texts: int = 4_000) -> DataFrame:
    """Add ``base`` and ``spans`` to ``docs``: arrays of kind, start and end in characters.

    ``spans`` holds the pattern spans of ``base`` and those that the tagger adds.
    It learns from ``max_texts`` texts and a few more with kinds that are rare in
    these; where no text holds a pattern span, none is added. Null and empty
    texts have no spans.
    """
    tagger = train_tagger(training_texts(docs, max_texts))

    def prepare():
        def compute(texts: list) -> list[pa.Array]:
            texts = [text or "" for text in texts]
            base = [base_spans(text) for text in texts]
            every = base if tagger is None else [
                sorted(own + added_spans(text, tags, own))
                for text, tags, own in zip(texts, tagger.tag(texts), base, strict=True)
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            named = [
                [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in own] for own in column] for column in (base, every)
            ]
            return [pa.array(column, kind) for column in named]

        return compute

    span = T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
    )
    return add_columns(docs, ["text"], [T.StructField(name, T.ArrayType(span)) for name in ("base", "spans")], prepare)


@own_names("base", "spans")
def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in brackets, such as ``[email]``."""

    def prepare():
        def compute(texts: list, spans: list) -> list[pa.Array]:
            masked = []
            for text, own in zip(texts, spans, strict=True):
                parts, free = [], 0
                for span in own:
                    if span["start"] >= free:
                        parts += [text[free : span["start"]], f"[{span['kind']}]"]
                    free = max(free, span["end"])
                masked.append(text if not own else "".join([*parts, text[free:]]))
            return [pa.array(masked, pa.string())]

        return compute

    found = find_personal_data(docs)
    names = docs.columns
    return add_columns(found, ["text", "spans"], [T.StructField("text", T.StringType())], prepare).select(*names)
