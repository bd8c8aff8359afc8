"""Personal data spans against the patterns written as single regular expressions.

All names, addresses and numbers are made up for the test.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ridelens.llm.gazetteers import known_card_number, known_mail_host, known_phone_number, public_address
from ridelens.llm.personal_data import KINDS, find_personal_data, loose_spans, luhn, plain_spans, train_span_classifier, votes
from tests.llm.rows import documents

REFERENCE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    def valid(kind, body):
        digits = re.sub("[^0-9]", "", body)
        return {
            "email": lambda: True,
            "ip": lambda: all(int(p) <= 255 for p in body.split(".")),
            "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
            "phone": lambda: 10 <= len(digits) <= 15,
        }[kind]()

    spans = [(m.start(), m.end(), kind) for kind, p in REFERENCE.items() for m in re.finditer(p, text) if valid(kind, m[0])]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def test_plain_spans():
    rng = random.Random(13)
    parts = ["a", "b_c", "@", "@x", ".com", ".", "-", "+", " ", "1", "22", "333", "4111 1111 1111 1111", "10.0.0.1", "(555)", "é", "\n", "%", "_x@d.ef"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(20_000)]
    texts += ["a" * 3000 + "@b.co", "x@y@b.c", "@b.c@d.e", "a@b.co_x@d.ef", "0" * 4000 + ".1.1.1", "1." * 500]
    for text in texts:
        assert plain_spans(text) == reference_spans(text), text
    assert len(plain_spans("a" * 2_000_000 + " a@b.c" + "@" * 200_000)) == 1


def test_added_spans(spark):
    texts = ["Write to ann (at) example (dot) org today", "Call me: (415) 555-2671 now", "Part no 415-155-2671", "é a.b@c.de 10.1.2.3", None, ""]
    texts += ["my phone is 212 555 0187", "Order 1234.1234.1234.1234", "mail +1 (212) 555-0187", "no data here"] * 5
    docs = documents(spark, texts).withColumn("spans", F.lit(1))
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert len(got) == len(texts)
    assert got[0] == [(9, 35, "email")] and got[1] == [(9, 23, "phone")] and got[3] == [(2, 10, "email"), (11, 19, "ip")]
    assert got[2] == got[4] == got[5] == got[7] == got[9] == [] and got[6] == [(12, 24, "phone")]
    for i, text in enumerate(texts):
        assert set(reference_spans(text or "")) <= set(got[i])
    assert find_personal_data(docs.limit(0)).count() == 0


def test_words_find_what_votes_miss(spark):
    """Words that go with phone numbers in their usual form tell others, though no voter knows them."""
    rng = random.Random(5)
    texts = [f"ring us on +{rng.choice(['1', '44', '28'])} {rng.randrange(200, 999)} 555 {rng.randrange(1000, 9999)} tonight" for _ in range(200)]
    for _ in range(200):
        number = f"{rng.randrange(200, 999)} {rng.choice('115')}{rng.randrange(20, 99)} {rng.randrange(1000, 9999)}"
        texts.append(f"{rng.choice(['order a', 'a'])} batch of {number} shipped")
    held_out = ["ring us on 212 155 0187 tonight", "a batch of 212 155 0187 shipped", "", None, "no number"]
    cast = {votes(t, s) for t in held_out[:2] for s in loose_spans(t, [])}
    assert cast == {(1, -1, 0)}
    # A small sample still learns from every pattern of votes.
    for size in (40_000, 120):
        classifier = train_span_classifier(documents(spark, texts), size)
        assert classifier.ballots[1, -1, 0] < 0
        got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in find_personal_data(documents(spark, held_out), classifier).collect()}
        assert got == {0: [(11, 23, "phone")], 1: [], 2: [], 3: [], 4: []}


def test_gazetteers():
    assert known_mail_host(["example", "ORG"]) and known_mail_host(["gmail", "zz"]) and not known_mail_host(["file", "txt"])
    assert known_card_number("4" + "0" * 15) and known_card_number("2221" + "0" * 12) and not known_card_number("2721" + "0" * 12)
    assert known_card_number("34" + "0" * 13) and not known_card_number("34" + "0" * 14)
    assert public_address([8, 8, 44, 8]) and not public_address([1, 2, 3, 4])
    assert not any(map(public_address, ([127, 0, 0, 99], [192, 0, 2, 1], [250, 1, 1, 1], [300, 1, 1, 1])))
    assert known_phone_number("2125550187") and not known_phone_number("2121550187") and not known_phone_number("9115550187")
    assert known_phone_number("00493012345") and known_phone_number("0035312345") and not known_phone_number("0028912345")
