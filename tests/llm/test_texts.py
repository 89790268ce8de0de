import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillroll.llm import bpe, ngram_join, packing, page_text, personal_data, token_totals
from tillroll.llm.common import tokenizer_path
from tillroll.llm.tokens import PieceTable

LIBRARY = Tokenizer.from_file(tokenizer_path())
# Odd texts made up for the tests.
ODD = [None, "", " \n ", "a\x1cb don't x'LL", "ΑΣ ΣΑΣ.", "<|endoftext|>x<|startoftext|>", "aaaaaaa aaaa", "é ﬁ ½³ 你好 🙂‍👩", "q\x00 \x00", "long " * 5000]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(max_size=30), max_size=4))
def test_ids_are_the_librarys(texts):
    ids, counts = PieceTable(bpe.load_bpe(tokenizer_path()).encode).texts(texts)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1]) if texts else [], strict=True):
        assert own.tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_encode_and_decode_tables(docs):
    rows = {r.doc_id: r for r in bpe.decode_ids(bpe.encode_texts(docs(*enumerate(ODD)))).collect()}
    for i, text in enumerate(ODD):
        want = LIBRARY.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == want and rows[i].decoded == LIBRARY.decode(want, skip_special_tokens=False)
    assert bpe.encode_texts(docs((1, "a")).limit(0)).count() == 0


def test_packing_places_every_token_once(docs):
    texts = [*ODD, *("word " * n for n in range(1, 60)), "word " * 30]
    rows = packing.pack_documents(docs(*enumerate(texts)), size=64).collect()
    lengths = {i: len(LIBRARY.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    for i, length in lengths.items():
        own = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == i)
        assert own == [(p, p * 64, min(64, length - p * 64)) for p in range(-(-length // 64))]
    at = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 64 and len(at) <= 1.02 * sum(lengths.values()) / 64 + 2
    assert packing.pack_documents(docs((1, "a")).limit(0)).count() == 0


def brute_components(texts, words, percent):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
        sets[i] = {tuple(w[j : j + words]) for j in range(len(w) - words + 1)} if len(w) >= words else ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(docs, words, percent):
    rng = np.random.default_rng(percent)
    texts = list(enumerate([*ODD, "A b", "a  B", "one"]))
    for size in (8, 12, 21, 24, 60, 200):
        base = [f"w{x}" for x in rng.integers(0, 10_000, size)]
        for _ in range(7):
            copy = list(base)
            for at in rng.integers(0, size, rng.integers(0, 1 + size // 20)):
                copy[at] = f"n{rng.integers(0, 50)}"
            texts.append((len(texts), " ".join(copy[: size - rng.integers(0, 2)])))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs(*texts), words, percent).collect()}
    assert got == brute_components(texts, words, percent)
    kept = ngram_join.one_of_each(docs(*texts), words, percent)
    assert kept.columns == docs((1, "")).columns and {r.doc_id for r in kept.collect()} == {i for i, (_, c) in got.items() if i == c}


def test_strict_spans_and_masks(docs):
    # Made-up addresses and numbers.
    text = "🙂 a@b.c+d@e.f 1.2.3.4.5 256.1.1.1, 4111 1111 1111 1111 +1 (988) 555-2485 +12 " + "7" * 3000
    found = {r.doc_id: r for r in personal_data.personal_spans(docs((1, text), (2, None), (3, ""))).collect()}
    assert [(s.kind, s.said) for s in found[1].strict] == [
        ("email", "a@b.c"), ("email", "+d@e.f"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (988) 555-2485")]
    assert all(text[s.start : s.end] == s.said for s in found[1].strict) and not found[2].strict and not found[3].strict
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs((1, text), (2, None), (3, "x"))).collect()}
    assert masked[1].text == "🙂 <email><email> <ip>.5 256.1.1.1, <card> <phone> +12 " + "7" * 3000 and masked[1].version == "x"
    assert masked[2].text is None and masked[3].text == "x" and masked[1].n_chars == len(masked[1].text)


def test_contexts_reveal_unseen_identifiers(docs):
    known = [(i, f"please call me on +1 (988) 555-24{i:02d} today") for i in range(30)]
    added = {r.doc_id: r.added for r in personal_data.personal_spans(docs(*known, (50, "please call me on 988-555-7766 today"), (51, "total is 988-555-7766 today"))).collect()}
    assert [(s.kind, s.said) for s in added[50]] == [("phone", "988-555-7766")] and not added[51] and not added[0]


def test_contexts_reveal_numbers_written_in_groups(docs):
    # Numbers made up for the test.
    known = [(i, f"please call me on +1 (988) 555-24{i:02d} today") for i in range(30)]
    unseen = ["020 7946 0958", "(020) 7946 0958", "(988) 555-0123", "0044 (0)20 7946.0958", "020-7946 0958", "988-555-7766"]
    texts = [(50 + i, f"please call me on {said} today") for i, said in enumerate(unseen)]
    others = [(90, "the total is 020 7946 0958 today"), (91, "please call me on 12 30 today"), (92, "please call me on " + "12 " * 20_000)]
    added = {r.doc_id: [(s.kind, s.said) for s in r.added] for r in personal_data.personal_spans(docs(*known, *texts, *others)).collect()}
    assert [added[i] for i, _ in texts] == [[("phone", said)] for said in unseen]
    assert not any(added[i] for i, _ in others + known)
    masked = personal_data.mask_personal_data(docs(*known, *texts)).where("doc_id >= 50").select("text").distinct().collect()
    assert [r.text for r in masked] == ["please call me on <phone> today"]


def test_page_text(spark):
    page = "<html><head><title>t</title></head><body><nav><a>Home</a></nav>{}<footer>&copy; x</footer></body></html>"
    # Pages made up for the test.
    pages = [
        (1, "http://a.b/1", page.format("<article><h1>Tom &amp;  Ann</h1><p><b>One<br>two<p>3<section class='user-comments'><p>nice!</section></article>")),
        (2, "http://a.b/2", page.format("<div>Site notice line</div><div>Own words</div>")),
        (3, "http://a.b/3", page.format("<div>Site notice line</div><div>Other words</div>")),
        (4, None, None), (5, "http://c.d/", ""), (6, "http://a.b/1", "<script>var t='</p>'</script>x" + "y " * 9000),
    ]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)).collect()}
    assert got[1] == "Tom & Ann\nOne two\n3" and got[4] == got[5] == "" and got[6].endswith("y y")
    assert "Own words" in got[2] and got[3] == "Other words"


def text_lines(html):
    return [line for line, _ in page_text.page_lines(html)]


@pytest.mark.parametrize(
    "block",
    [
        "<p class=advert>Buy<p>Text<p>more",
        "<p class=advert>Buy<div>Text</div><p>more",
        "<section><p class=advert>Buy</section><p>Text<p>more",
        "<ul><li class=advert>Buy<ul><li>now</ul><li>Text<li>more</ul>",
        "<dl><dt class=advert>Buy<dd>Text<dt>more</dl>",
        "<table><tr><td class=advert>Buy<table><td>now</table><tr><td>Text<tr><td>more</table>",
        "<table><tr class=advert><td>Buy<tr><td>Text</table><p>more",
    ],
)
def test_furniture_without_end_tag_ends_where_html_ends_it(block):
    # Pages made up for the test.
    assert text_lines(f"<body><article>{block}</article><p>after</body>") == ["Text", "more", "after"]


def test_names_made_from_headings_keep_article_text():
    # A page made up for the test.
    kept = (
        "<section id=search-methods><h2 id=related-work>a</h2><p id=notice>b</section><h2><span id=Comments>c</span></h2>"
        "<div class=section id=search>d</div><div class='search-methods wide'>e</div>"
    )
    left_out = "<div class='wide ad'>x</div><div id=comments>x</div><ul class=related-posts><li>x</ul><p class=ad-container>x</p>"
    assert text_lines(f"<article>{kept}{left_out}</article>") == list("abcde")


def test_shared_lines_are_a_longest_common_subsequence():
    assert page_text.shared_lines(list("abcbdab"), list("bdcaba")).sum() == 4
    assert not page_text.shared_lines(["a"], []).any()


def test_token_totals_follow_changes_once(spark, docs, scratch):
    old, new = docs((1, "a b"), (2, "c"), (3, None)), docs((1, "a b c"))
    counts = token_totals.token_counts(old)
    for _ in range(2):
        token_totals.commit_changes(scratch, "first", inserted=counts)
    revised = token_totals.token_counts(new).join(counts.selectExpr("doc_id", "tokens as old_tokens"), "doc_id")
    for _ in range(2):
        token_totals.commit_changes(scratch, "second", deleted=counts.where("doc_id = 2"), revised=revised)
    assert [tuple(r)[3:] for r in token_totals.token_totals(spark, scratch).collect()] == [(2, 3)]


def test_totals_of_stored_documents_survive_all_kinds_of_changes(spark, sf0001, monkeypatch):
    commit, batches, kinds = token_totals.commit_changes, [], set()

    def noted(store, batch, **changes):
        batches.append(batch)
        kinds.update(changes)
        commit(store, batch, **changes)

    monkeypatch.setattr(token_totals, "commit_changes", noted)
    got = token_totals.token_totals_job(spark, sf0001).collect()
    counts = token_totals.token_counts(token_totals.read_table(spark, sf0001, "documents"))
    want = counts.groupBy(*token_totals.KEYS).agg({"*": "count", "tokens": "sum"}).select(*token_totals.KEYS, "count(1)", "sum(tokens)").collect()
    assert got and set(map(tuple, got)) == set(map(tuple, want)) and len(got) == len(want)
    assert kinds == {"inserted", "deleted", "revised"} and 1 < len(set(batches)) < len(batches)


def test_digest_query(spark, sf0001):
    row = bpe.token_digests_job(spark, sf0001).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf0001}/documents.parquet").where(f"doc_id = {row.doc_id}").first().text
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(1)
    for size in [*range(1, 40), 75, 150, 400, 1500] * 5:
        one = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        apart = size * (100 - percent) // percent
        lost = int(rng.integers(0, apart + 1))
        other = np.unique(np.concatenate([rng.permutation(one)[lost:], rng.integers(0, 2**64, apart - lost, dtype=np.uint64)]))
        if 100 * len(np.intersect1d(one, other)) >= percent * len(np.union1d(one, other)) > 0:
            assert len(np.intersect1d(ngram_join.signatures(one, percent), ngram_join.signatures(other, percent)))


def test_unrelated_large_sets_share_no_signature():
    rng = np.random.default_rng(2)
    marks = np.concatenate([ngram_join.signatures(np.unique(rng.integers(0, 2**64, 3000, dtype=np.uint64)), 80) for _ in range(50)])
    assert len(np.unique(marks)) == len(marks)


def test_spans_of_long_lists_are_those_of_short_ones(docs, monkeypatch):
    # Made-up addresses and numbers, more than one run of spans holds.
    monkeypatch.setattr(personal_data, "CHUNK", 3)
    words = [w for i in range(20) for w in (f"é{i}", f"user{i}@mail.example", "or", f"10.0.0.{i}", f"call +1 (988) 555-24{i:02d}")]
    text = " ".join(words)
    found = personal_data.personal_spans(docs((1, text))).first()
    assert [s.said for s in found.strict] == re.findall(r"\S+@\S+", text) + re.findall(r"10\.\S+", text) + re.findall(r"\+1 \S+ \S+", text)
    assert all(text[s.start : s.end] == s.said for s in found.strict)
    masked = re.sub(r"\S+@\S+", "<email>", re.sub(r"10\.\S+", "<ip>", re.sub(r"\+1 \S+ \S+", "<phone>", text)))
    assert personal_data.mask_personal_data(docs((1, text))).first().text == masked
