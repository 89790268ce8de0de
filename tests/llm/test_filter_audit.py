"""The filter audit against plain removal of documents, order by order."""

import re
from itertools import permutations

from tillroll.llm.filter_audit import audit_filters, filter_audit_job
from tillroll.sources.tables import read_table


def brute_force(docs, labels):
    """Apply all orders to (doc_id, text, part) rows, one document at a time."""
    first, fails = {}, {}
    for i, text, _ in docs:
        first[text] = min(i, first.get(text, i))
    for i, text, _ in docs:
        words = re.findall("[^ \t-\r]+", text)
        caps = len(re.findall("[A-Z]", text))
        fails[i] = {
            f
            for f, bad in zip(
                "ABCDE",
                (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * caps > 3 * len(text), re.search("[#$%&*|]", text), first[text] < i),
                strict=True,
            )
            if bad
        }
    out = {}
    for part in {p for *_, p in docs}:
        ids = [i for i, _, p in docs if p == part]
        share = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                share[f] += len(gone)
                redundant = sum(f in fails[i] for i in ids) - len(gone)
                lost = [sum(labels.get(i, (None, None))[k] == 1 for i in gone) for k in (0, 1)]
                out[part, "".join(order), step] = [len(left), len(gone), redundant, sum(fails[i] == {f} for i in ids), *lost]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(share[order[step - 1]])
    return out


def as_dict(result):
    return {(r.part, r.filter_order, r.step): list(r[3:]) for r in result.collect()}


def test_audit_equals_removing_documents(spark):
    many = " ".join(f"w{i}" for i in range(250))
    # Made-up texts that fail different filters, with copies across parts, a null text and a null part.
    texts = [many, many + " $", "ONE " * 300, many, "x", "x", "", None, many.upper(), "a\x0bb\x1cc " * 120, many + " $", "é" * 40 + "AB"]
    rows = [(i, t, ["en", "fr", None][i % 3], i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, failed int")
    labels = {i: (i % 2, None if i % 4 else 1) for i in range(9)}
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int")
    assert as_dict(audit_filters(docs, known)) == brute_force([(i, t or "", p or "") for i, t, p, _ in rows], labels)
    assert audit_filters(docs.limit(0), known).collect() == []


def test_audit_of_the_stored_documents(spark, sf0001):
    docs = [(r.doc_id, r.text or "", r.lang or "") for r in read_table(spark, sf0001, "documents").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in read_table(spark, sf0001, "labels").collect()}
    assert as_dict(filter_audit_job(spark, sf0001)) == brute_force(docs, labels)
