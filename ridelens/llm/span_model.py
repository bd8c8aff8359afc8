"""What the form of a span and the words around it say, learned from soft labels.

Each description of a span is hashed to one of ``SLOTS`` weights, so the model has a fixed size and
new words need no vocabulary.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash

SLOTS = 1 << 15
BEFORE_CHARS, AFTER_CHARS = 48, 24
BEFORE_WORDS, AFTER_WORDS = 4, 2
LETTERS = re.compile(r"[^\W\d_]+")
STEPS = 300
PENALTY = 0.1


def span_features(text: str, start: int, end: int, kind: str, ignored: re.Pattern) -> list[int]:
    """Weight numbers of a span: its form and length, the words before and after it, and the word
    right before it.  Words that match ``ignored`` do not count."""
    body = text[start:end]
    before = LETTERS.findall(text[max(0, start - BEFORE_CHARS) : start].lower())[-BEFORE_WORDS:]
    after = LETTERS.findall(text[end : end + AFTER_CHARS].lower())[:AFTER_WORDS]
    before, after = ([w for w in words if not ignored.search(w)] for words in (before, after))
    said = ["form " + re.sub("[0-9]", "9", LETTERS.sub("a", body)), f"length {len(body) // 4}"]
    said += [f"before {w}" for w in set(before)] + [f"after {w}" for w in set(after)]
    said += [f"next {before[-1]}"] if before else []
    return [xxhash.xxh3_64_intdigest(f"{kind} {s}".encode("utf-8", "surrogatepass")) % SLOTS for s in said]


def fit_span_model(features: list[np.ndarray], labels: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Weights of a penalised logistic regression; ``labels`` are probabilities.

    ``prior`` holds the log-odds of each span before anything is known about it, so the weights
    learn only what differs from that.
    """
    weights, seen = np.zeros(SLOTS), np.full(SLOTS, 1e-8)
    if not len(labels):
        return weights
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    slot = np.concatenate(features).astype(np.int64)
    for _ in range(STEPS):
        score = prior + np.bincount(row, weights[slot], len(labels))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        slope = np.bincount(slot, error[row], SLOTS) + PENALTY * weights
        seen += slope**2
        weights -= 0.5 * slope / np.sqrt(seen)
    return weights
