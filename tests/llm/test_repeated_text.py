"""Removal of repeated passages against a count of every string."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import repeated_text
from tillroll.llm.repeated_text import repeated_text_job, without_repeats
from tillroll.sources.tables import read_table


def brute_force(rows, least=200):
    texts = [(i, (t or "").encode()) for i, t in rows]
    count = Counter(t[p : p + least] for _, t in texts for p in range(len(t) - least + 1))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - least + 1):
            if count[t[p : p + least]] > 1:
                gone[p : p + least] = True
        spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone])) == 1))
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        out.append((i, len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def noise(rng, n):
    return "".join(rng.choice("abcdé fghij") for _ in range(n))


@pytest.mark.parametrize("step", [1 << 20, 300])
def test_repeats_equal_a_count_of_all_strings(spark, docs, monkeypatch, step):
    monkeypatch.setattr(repeated_text, "STEP_BYTES", step)
    rng = random.Random(5)
    passage, other = noise(rng, 700), noise(rng, 260)
    # Made-up texts: whole copies, one passage in many surroundings, parts of it just under and over the least length.
    texts = [passage, passage, noise(rng, 900), None, "", "short", "short", "ab" * 300, "x" * 199, "x" * 199, "y" * 201, "z" * 200]
    texts += [noise(rng, rng.randrange(80)) + passage[a : a + n] + noise(rng, 90) for a, n in [(0, 700), (3, 150), (100, 199), (101, 205), (300, 230), (350, 240), (7, 400)]]
    texts += [noise(rng, 50) + other + noise(rng, 30) + other[40:] + noise(rng, 9), passage[:350] + other[:200] + passage[350:]]
    texts += [other[: 100 + i] + "#" + other[100 + i :] for i in range(0, 100, 9)]
    rows = list(enumerate(texts))
    got = without_repeats(docs(*rows, rows[2]).repartition(3))
    assert sorted(map(tuple, got.collect())) == brute_force([*rows, rows[2]])


def test_repeats_of_an_empty_table(spark, docs):
    assert without_repeats(docs((1, "x")).limit(0)).collect() == []


def test_repeats_of_the_stored_documents(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf0001, "documents").collect()]
    assert sorted(map(tuple, repeated_text_job(spark, sf0001).collect())) == brute_force(rows)
