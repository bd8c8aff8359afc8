"""Personal data in texts by weak supervision.

Plain patterns find e-mail addresses, IP addresses, card and phone numbers in their usual forms.
Looser patterns propose more spans, such as ``ann (at) example (dot) org``.  A format rule,
gazetteers and the words before a span vote on each; expectation-maximisation over all documents'
votes estimates how reliable each voter is.  The outcome labels spans to train a classifier on their
form and on the words around them that no voter knows; it decides where the votes are silent or wrong.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.gazetteers import known_card_number, known_mail_host, known_phone_number, public_address
from ridelens.llm.span_model import fit_span_model, span_features
from ridelens.llm.text import read_corpus
from ridelens.sinks.workspace import materialize

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64}\s?[\[(]\s?at\s?[\])]\s?[\w-]{1,63}(?:(?:\s?[\[(]\s?dot\s?[\])]\s?|\.)[\w-]{1,63}){1,5}", re.IGNORECASE),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?:\[\.\][0-9]{1,3}|\.[0-9]{1,3}){3}(?![\w.])"),
    "card": re.compile(r"(?<![\w.])[0-9]{4}([._/])[0-9]{4}\1[0-9]{4}\1[0-9]{2,7}(?![\w.])"),
    "phone": re.compile(r"(?<![\w+.-])(?:(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}|00[1-9][0-9]{0,2}(?:[\x20/-][0-9]{2,8}){2,5})(?![\w-])"),
}
CONTEXT = {
    "email": re.compile(r"mail|contact|write|reach|@", re.IGNORECASE),
    "ip": re.compile(r"\bip\b|host|server|address|login|from", re.IGNORECASE),
    "card": re.compile(r"card|visa|master|amex|pay|credit|debit", re.IGNORECASE),
    "phone": re.compile(r"phone|call|tel|fax|mobile|cell|dial|text me", re.IGNORECASE),
}
OTHER_NUMBER = re.compile(r"isbn|order|invoice|version|release|serial|sku|part no|item|chapter|section", re.IGNORECASE)
CONTEXT_CHARS = 40
VOTERS = ("format", "gazetteer", "context")
BALLOTS = list(product((-1, 0, 1), repeat=len(VOTERS)))
VOTED_WORDS = {kind: re.compile(f"{near.pattern}|{OTHER_NUMBER.pattern}") for kind, near in CONTEXT.items()}
# Spans that train the classifier; each pattern of votes gives an equal share, if it has as many.
SAMPLE_SPANS = 40_000


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def is_octet(digits: str) -> bool:
    """At most 255, however many zeros lead."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) <= 255


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every span in its usual form, leftmost and non-overlapping per kind."""
    found = []
    last = 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        # No '@' can be part of the local name, so each character is looked at once.
        low = max(last, text.rfind("@", 0, m.start()) + 1)
        local = LOCAL_END.search(text, max(low, m.start() - 256), m.start())
        if local and local.start() == m.start() - 256 and low < local.start():
            local = LOCAL_END.search(text, low, m.start())
        if local:
            last = m.end()
            found.append((local.start(), last, "email"))
    if re.search("[0-9]", text):
        found += [(m.start(), m.end(), "ip") for m in IP.finditer(text) if all(map(is_octet, m[0].split(".")))]
        for m in CARD.finditer(text):
            if 14 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
                found.append((m.start(), m.end(), "card"))
        found += [(m.start(), m.end(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def loose_spans(text: str, plain: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Further candidates that overlap no plain span."""
    if not re.search(r"[0-9]|[\[(]\s?at", text, re.IGNORECASE):
        return []
    found = [(m.start(), m.end(), kind) for kind, pattern in LOOSE.items() for m in pattern.finditer(text)]
    return [s for s in found if all(s[1] <= p[0] or p[1] <= s[0] for p in plain)]


def votes(text: str, span: tuple[int, int, str]) -> tuple[int, int, int]:
    """One vote of each voter: 1 for personal data, -1 against, 0 for no opinion."""
    start, end, kind = span
    body, before = text[start:end], text[max(0, start - CONTEXT_CHARS) : start]
    digits = digits_of(body)
    if kind == "email":
        host = re.split(r"@|[\[(]\s?at\s?[\])]", body, flags=re.IGNORECASE)[-1]
        parts = [p for p in re.split(r"[^A-Za-z0-9-]+", re.sub(r"[\[(]\s?dot\s?[\])]", ".", host, flags=re.IGNORECASE)) if p]
        fits, known = 1, bool(parts) and known_mail_host(parts)
    elif kind == "ip":
        parts = [int(p[-4:]) for p in re.findall("[0-9]+", body)]
        fits, known = max(parts) <= 255, public_address(parts)
    elif kind == "card":
        fits, known = luhn(digits), known_card_number(digits)
    else:
        # A plus sign already says that a calling code follows.
        fits, known = 10 <= len(digits) <= 15, known_phone_number("00" + digits if body[0] == "+" else digits)
    near = 1 if CONTEXT[kind].search(before) else -1 if OTHER_NUMBER.search(before) else 0
    return 1 if fits else -1, 1 if known else -1, near


def _features(text: str, span: tuple[int, int, str]) -> list[int]:
    return span_features(text, *span, VOTED_WORDS[span[2]])


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            plain = plain_spans(text)
            for usual, spans in ((True, plain), (False, loose_spans(text, plain))):
                rows += [(s[2], usual, *votes(text, s), _features(text, s)) for s in spans]
        yield pd.DataFrame(rows, columns=["kind", "plain", *VOTERS, "features"])


def estimate_reliability(table: np.ndarray, plain: np.ndarray, weight: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior that each vote pattern is personal data, by expectation-maximisation.

    ``table`` holds votes per pattern, ``weight`` its number of spans.  Spans in their usual
    form count as personal data; the smoothing starts every voter as better than chance.
    """
    belief = np.where(plain, 1.0, 1 / (1 + np.exp(-table.sum(axis=1))))
    for _ in range(rounds):
        # How common plain forms are says nothing about the other candidates.
        share = (belief @ (weight * ~plain) + 1) / (weight[~plain].sum() + 2)
        log_odds = np.full(len(table), math.log(share / (1 - share)))
        for voter in range(table.shape[1]):
            for vote in (-1, 0, 1):
                cast = table[:, voter] == vote
                yes = ((belief * weight)[cast].sum() + 2 + vote) / (belief @ weight + 6)
                no = (((1 - belief) * weight)[cast].sum() + 2 - vote) / ((1 - belief) @ weight + 6)
                log_odds[cast] += math.log(yes / no)
        belief = np.where(plain, 1.0, 1 / (1 + np.exp(-np.clip(log_odds, -30, 30))))
    return belief


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds that a span is personal data: from the three votes, plus ``weights`` of its words."""

    ballots: dict[tuple[int, int, int], float]
    weights: np.ndarray

    def accepts(self, text: str, span: tuple[int, int, str]) -> bool:
        return self.ballots[votes(text, span)] + self.weights[_features(text, span)].sum() > 0


def train_span_classifier(docs: DataFrame, sample_spans: int = SAMPLE_SPANS) -> SpanClassifier:
    """A classifier learned from all spans that the texts of ``docs`` propose.

    The reliability of the voters rests on the votes of all documents.  What reaches the driver is
    one row per pattern of votes and about ``sample_spans`` spans as numbers, never text.
    """
    pattern = ["kind", "plain", *VOTERS]
    columns = f"kind string, plain boolean, {', '.join(f'{v} int' for v in VOTERS)}"
    texts = docs.where("text is not null").select("text")
    spans = materialize(texts.mapInPandas(_candidates, f"{columns}, features array<int>"), "span-candidates")
    rows = spans.groupBy(*pattern).agg(F.count(F.lit(1)).alias("n")).orderBy(*pattern).collect()
    # Votes that no span got weigh nothing, but have a probability too.
    table = np.array([[r[v] for v in VOTERS] for r in rows] + [list(b) for b in BALLOTS])
    plain = np.array([r["plain"] for r in rows] + [False] * len(BALLOTS))
    belief = estimate_reliability(table, plain, np.array([r["n"] for r in rows] + [0] * len(BALLOTS), dtype=float))
    ballots = dict(zip(BALLOTS, _log_odds(belief[len(rows) :]).tolist()))
    if not rows:
        return SpanClassifier(ballots, fit_span_model([], np.empty(0), np.empty(0)))
    share = sample_spans / len(rows)
    labels = docs.sparkSession.createDataFrame(
        [(*[r[c] for c in pattern], float(b), min(1.0, share / r["n"])) for r, b in zip(rows, belief)], f"{columns}, label double, share double"
    )
    chosen = spans.join(F.broadcast(labels), pattern).where(F.rand(seed=7) < F.col("share"))
    sample = chosen.select("kind", "features", "label").limit(2 * sample_spans).toPandas()
    prior = _log_odds(sample.groupby("kind")["label"].transform("mean").to_numpy())
    return SpanClassifier(ballots, fit_span_model(list(sample["features"]), sample["label"].to_numpy(), prior))


def find_personal_data(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """``doc_id``, ``plain`` and ``spans`` of each document; both list (``start``, ``end``, ``kind``).

    ``plain`` holds spans in their usual form, ``spans`` those and what the classifier adds; both
    are ordered by start, then kind.  Offsets count code points, ends are exclusive.  A null text
    has no spans.  Rows are independent, and other columns of ``docs`` are not read.  Without
    a ``classifier``, ``docs`` train one.
    """
    classifier = train_span_classifier(docs) if classifier is None else classifier

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            plain, spans = [], []
            for text in batch["text"]:
                text = text if isinstance(text, str) else ""
                usual = plain_spans(text)
                more = [s for s in loose_spans(text, usual) if classifier.accepts(text, s)]
                plain.append(usual)
                spans.append(sorted(usual + more, key=lambda s: (s[0], KINDS.index(s[2]))))
            yield pd.DataFrame({"doc_id": batch["doc_id"], **{n: [[dict(zip(("start", "end", "kind"), s)) for s in row] for row in v] for n, v in (("plain", plain), ("spans", spans))}})

    span = "array<struct<start: int, end: int, kind: string>>"
    return docs.select("doc_id", "text").mapInPandas(found, f"doc_id long, plain {span}, spans {span}")


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document under ``root``: counts, a digest and all spans as text."""
    found = find_personal_data(read_corpus(spark, root, "documents"))
    joined = {c: F.expr(f"array_join(transform({c}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')") for c in ("plain", "spans")}
    counts = [F.expr(f"cast(size(filter(plain, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined["plain"], 256).alias("base_sha256"), joined["spans"].alias("spans"))
