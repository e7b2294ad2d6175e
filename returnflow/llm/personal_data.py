"""Personal data in texts: patterns, and boosted trees over looser candidates.

Four patterns find e-mail addresses, IPv4 addresses, payment card numbers and
phone numbers in their usual form; these spans are always kept.  High-recall
generators also propose spans that only resemble them, which may overlap.
Gradient-boosted trees judge those by format and context, and a threshold
calibrated on held-out candidates selects the redactions to add.  They learn
from a bounded sample of candidates: those that the patterns confirm, the same
data rewritten in looser forms where they stand, and all that is neither.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import lowest_hashes

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
LOOSE = (
    ("email", re.compile(r"[A-Za-z0-9._%+-]{1,64}(?: ?@ ?| ?[\[(]at[\])] ?)[A-Za-z0-9-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]{1,63}){1,8}")),
    ("ip", re.compile(r"[0-9]{1,3}(?: ?\. ?[0-9]{1,3}){3}")),
    ("card", re.compile(r"[0-9](?:[ ./_-]{0,2}[0-9]){11,18}")),
    ("phone", re.compile(r"(?:\+|\(|00)?[0-9](?:[ ().\n/-]{0,3}[0-9]){7,14}")),
)
SAMPLE = 4_000
TREES = 40
DEPTH = 3
PRECISION = 0.995


def luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of the patterns' matches, in order.

    Matches are leftmost and do not overlap within a kind; one that fails its
    check (octets, digits, Luhn sum) is dropped and not tried again in part.
    """
    found = []
    at, past = text.find("@"), 0
    while at >= 0:
        start = at
        while start > past and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        past = domain.end() if domain else at + 1
        if domain:
            found.append((start, 0, past))
        at = text.find("@", past)
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int, int]]:
    """Spans that may be personal data, as ``pattern_spans`` gives them."""
    digits = DIGIT.search(text)
    return [
        (m.start(), kind, m.end())
        for kind, (name, loose) in enumerate(LOOSE)
        if digits or name == "email"
        if name != "email" or "@" in text or "at]" in text or "at)" in text
        for m in loose.finditer(text)
    ]


def describe(text: str, span: tuple[int, int, int]) -> list[float]:
    """Format and context of a candidate: what the trees may ask about."""
    start, kind, end = span
    own, before, after = text[start:end], text[max(start - 12, 0) : start], text[end : end + 12]
    digits = "".join(c for c in own if "0" <= c <= "9")
    groups = re.findall(r"[0-9]+", own)
    return [float(v) for v in (
        kind, len(own), len(digits), len(groups), max(map(len, groups), default=0), own.startswith("+"), "@" in own,
        own.count("."), own.count(" "), own.count("-"), "\n" in own, len(digits) > 1 and luhn(digits),
        max((int(g[:6]) for g in groups), default=0), before[-1:].isalnum(), after[:1].isalnum(), before[-1:] in ("+", "."),
        after[:1] == ".", "=" in before, sum(c.isdigit() for c in before + after),
    )]


def loosened(kind: int, own: str, pick: int) -> str:
    """A pattern's match in a form that no pattern fits, one of several by ``pick``.

    Empty if only a bare run of digits would be left, which any number could be.
    """
    if KINDS[kind] == "email":
        at, dot = ((" [at] ", " [dot] "), ("[at]", "[dot]"), (" (at) ", " (dot) "), ("(at)", "."))[pick % 4]
        local, domain = own.split("@")
        return local + at + domain.replace(".", dot)
    if KINDS[kind] == "ip":
        return own.replace(".", (" . ", ". ")[pick % 2])
    groups = re.findall(r"[0-9]+", own)
    if KINDS[kind] == "card":
        digits = "".join(groups)
        return "._/"[pick % 3].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    if len(groups) < 3:
        return ""
    if pick % 3 == 0 or len("".join(groups[1:])) < 8:
        return ("", "00")[pick % 2] + own[1:]
    area, *rest = groups[1:]
    return (f"({area}) " + "-".join(rest), "-".join(groups[1:]), " ".join(groups[1:]), ".".join(groups[1:]))[pick // 3 % 4]


def form(text: str, span: tuple[int, int, int]) -> str:
    """How a candidate is written, whatever its letters and digits.

    Empty for one cut out of a longer word or number.
    """
    start, kind, end = span
    if text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum():
        return ""
    own = text[start:end]
    return f"{kind} " + (re.sub(r"[A-Za-z0-9._%+-]+", "a", own)[:6] if KINDS[kind] == "email" else re.sub(r"[0-9]", "0", own))


def examples(text: str, doc: int) -> list[tuple[int, list[float], float, str]]:
    """(place in a random order, description, 1 if personal data, form) to learn from.

    Only what is not confirmed as it stands has a form.
    """
    known = pattern_spans(text)
    confirmed = set(known)
    rows = [
        (hash((doc, *span)), describe(text, span), float(span in confirmed), "" if span in confirmed else form(text, span))
        for span in candidates(text)
    ]
    for start, kind, end in known:
        place = hash((doc, start, kind, end, 1))
        own = loosened(kind, text[start:end], place)
        before, after = text[max(start - 40, 0) : start], text[end : end + 40]
        near, span = before + own + after, (len(before), kind, len(before) + len(own))
        found = candidates(near) if own else []
        if span in found:
            rows += [
                (hash((place, *c)), describe(near, c), float(c == span), form(near, c) if c == span else "")
                for c in found if c[0] < span[2] and span[0] < c[2]
            ]
    return rows


class Trees:
    """Gradient-boosted regression trees on the logistic loss, in numpy."""

    def __init__(self, rate: float = 0.3):
        self.rate, self.base, self.trees = rate, 0.0, []

    def _grow(self, x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int):
        value = slope.sum() / (curve.sum() + 1)
        best = (1e-6, None, None)
        if depth and len(x) >= 20:
            whole = slope.sum() ** 2 / (curve.sum() + 1)
            for f in range(x.shape[1]):
                for cut in np.unique(np.quantile(x[:, f], np.linspace(0.02, 0.98, 25), method="lower")):
                    left = x[:, f] <= cut
                    a, b = slope[left].sum(), curve[left].sum()
                    gain = a**2 / (b + 1) + (slope.sum() - a) ** 2 / (curve.sum() - b + 1) - whole
                    if gain > best[0]:
                        best = (gain, f, cut)
        if best[1] is None:
            return value
        left = x[:, best[1]] <= best[2]
        return (best[1], best[2], self._grow(x[left], slope[left], curve[left], depth - 1),
                self._grow(x[~left], slope[~left], curve[~left], depth - 1))

    def _walk(self, tree, x: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(x), tree)
        left = x[:, tree[0]] <= tree[1]
        out = np.empty(len(x))
        out[left], out[~left] = self._walk(tree[2], x[left]), self._walk(tree[3], x[~left])
        return out

    def fit(self, x: np.ndarray, y: np.ndarray) -> Trees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.base)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(x, y - p, p * (1 - p), DEPTH)
            self.trees.append(tree)
            score += self.rate * self._walk(tree, x)
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for tree in self.trees:
            total += self.rate * self._walk(tree, x)
        return 1 / (1 + np.exp(-total))


def calibrated(x: np.ndarray, y: np.ndarray) -> tuple[Trees, float]:
    """Trees fitted on two thirds of the candidates, and their threshold.

    The threshold is the lowest score from which on at least PRECISION of the
    held-out candidates are personal data; above 1 if there is none.
    """
    held = np.arange(len(y)) % 3 == 0
    if len(y) < 60 or y[~held].min() == y[~held].max():
        return Trees(), 2.0
    model = Trees().fit(x[~held], y[~held])
    scores = model.score(x[held])
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(y[held][order]) / np.arange(1, held.sum() + 1)
    last = np.append(scores[order][1:] < scores[order][:-1], True)
    good = np.flatnonzero((right >= PRECISION) & last)
    return model, float(max(scores[order][good[-1]], 0.5)) if len(good) else 2.0


def fitted(docs: DataFrame, sample: int = SAMPLE) -> tuple[Trees, float]:
    """Learn from a bounded sample of at most ``sample`` examples, from about 16 times as many texts.

    Candidates that no pattern confirms but that are written like rewritten
    personal data may be just that, so they do not count as negative examples.
    """

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows += examples(text.as_py() or "", doc)
            if rows:
                rows = sorted(rows)[:sample]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["place", "x", "y", "form"])

    texts = docs.select(F.struct("doc_id", "text").alias("key"))
    drawn = lowest_hashes(texts, F.col("key"), 16 * sample).select(F.xxhash64("key").alias("doc"), "key.text").mapInArrow(propose, "place long, x array<double>, y double, form string")
    rows = drawn.orderBy("place", "x").limit(sample).collect()
    loose = {r["form"] for r in rows if r["y"] and r["form"]}
    rows = [r for r in rows if r["y"] or r["form"] not in loose]
    return calibrated(np.array([r["x"] for r in rows]), np.array([r["y"] for r in rows]))


def personal_spans(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``base``, true if a pattern found it; they are sorted by start, then kind in
    the order of KINDS.  Added spans overlap no pattern's span and no span added
    before them.  Null texts are empty and have no spans; rows that repeat are
    searched each.
    """
    model = docs.sparkSession.sparkContext.broadcast(fitted(docs, sample))
    struct = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, least = model.value
        for batch in batches:
            rows, asked = [], []
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                rows.append([(*s, True) for s in spans])
                for span in candidates(text):
                    if not any(s[0] < span[2] and span[0] < s[2] for s in spans):
                        asked.append((i, span, describe(text, span)))
            if asked and least <= 1:
                scores = trees.score(np.array([a[2] for a in asked]))
                for j in np.argsort(-scores, kind="stable"):
                    i, span, _ = asked[j]
                    if scores[j] >= least and not any(s[0] < span[2] and span[0] < s[2] for s in rows[i]):
                        rows[i].append((*span, False))
            spans = [[{"kind": KINDS[k], "start": a, "end": b, "base": base} for a, k, b, base in sorted(r)] for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(struct))], ["doc_id", "spans"])

    found = "array<struct<kind:string,start:long,end:long,base:boolean>>"
    kind = docs.select("doc_id", F.lit(None).cast(found).alias("spans")).schema
    return docs.select("doc_id", "text").mapInArrow(search, kind)
