"""Fill-in-the-middle examples against the rule stated on plain strings, and the way back."""

from __future__ import annotations

import hashlib
import random
import re

from ridelens.llm.fill_in_middle import StoredText, example_digests, fill_in_middle, restored, store_texts, to_frames, unpack
from tests.llm.rows import documents, pseudo_words

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def example(doc_id, text):
    text = text or ""
    found = UNITS.findall(text)
    digits = sha(f"42:{'' if doc_id is None else doc_id}")
    h = [int(digits[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(found), "plain", None, None, text
    a, b = sorted((h[0] % (len(found) + 1), h[1] % (len(found) + 1)))
    prefix, middle, suffix = ("".join(p) for p in (found[:a], found[a:b], found[b:]))
    if h[3] % 100 < 80:
        return len(found), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(found), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts():
    rng = random.Random(5)
    texts = [None, "", " ", "\n\t ", "one", " one", "one ", "a <P> b", "a<M>b c", "<", "ä ö ü  ", "x y z", "𝄞 𝄞𝄞 a"]
    texts += ["".join(rng.choice(["a", "bc", " ", "\n", "é", "\r\n", "𝄞", "<", "P>"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    # Longer than a frame; one unit that is longer than a frame; white space only.
    return texts + [" ".join(pseudo_words(rng, 60_000)), "y" * 200_000 + " z", " " * 150_000, "w " * 90_000]


def test_examples(spark):
    texts = odd_texts()
    docs = documents(spark, texts).selectExpr("*", "1 AS n", "'x' AS form", "'y' AS frames")
    rows = fill_in_middle(store_texts(docs.repartition(3)))
    got = {r.doc_id: r for r in rows.collect()}
    want = {i: example(i, t) for i, t in enumerate(texts)}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, "".join(map(unpack, r.output))) == want[i]
        assert "".join(map(unpack, restored(r.output, r.form))) == (text or "")
    assert {w[1] for w in want.values()} == {"plain", "spm", "psm"}
    digests = {r.doc_id: (r.output_sha256, r.restored_sha256) for r in example_digests(rows).collect()}
    assert digests == {i: (sha(want[i][4]), sha(t or "")) for i, t in enumerate(texts)}


def test_any_cut_of_small_frames():
    text = " ab  c\nd é " * 9
    found = UNITS.findall(text)
    for size in (1, 3, 7, 50, 1000):
        frames, units, chars = to_frames(text, size)
        assert "".join(map(unpack, frames)) == text and units[-1] == len(found) and chars[-1] == len(text)
        for a in range(len(found) + 1):
            for b in range(a, len(found) + 1):
                stored = StoredText(frames, units, chars)
                start, end = stored.place(a), stored.place(b)
                assert "".join(map(unpack, stored.between(start, end))) == "".join(found[a:b])
                assert stored.offset(end) == len("".join(found[:b]))
                assert len(stored.opened) <= 2


def test_odd_ids_and_no_rows(spark):
    big = 2**60 + 1
    rows = [(None, "a b c"), (big, "a b c"), (big, "a b c"), (-3, "a b c")]
    got = fill_in_middle(store_texts(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))).collect()
    assert [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, "".join(map(unpack, r.output))) for r in got] == [(i, *example(i, t)) for i, t in rows]
    assert example_digests(fill_in_middle(store_texts(spark.createDataFrame([], "doc_id long, text string")))).count() == 0


def test_seed_and_shares(spark):
    stored = store_texts(documents(spark, ["a b c d e f g"] * 40))
    assert {r.form for r in fill_in_middle(stored, rearranged=100, suffix_first=0).collect()} == {"psm"}
    assert {r.form for r in fill_in_middle(stored, rearranged=0).collect()} == {"plain"}
    one, other = ([r.output for r in fill_in_middle(stored, seed=s).orderBy("doc_id").collect()] for s in (1, 2))
    assert one != other
