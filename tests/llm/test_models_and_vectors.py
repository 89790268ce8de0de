import numpy as np
import pytest

from tillroll.llm import quality, toxicity, vector_dedup, vector_search

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_near_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 10))
    rows = [(i, (base[i % 40] + rng.normal(0, 0.06, 10)).astype(np.float32).tolist(), i % 2) for i in range(400)]
    rows += [(500, rows[0][1], 0), (501, None, 0), (502, [0.0] * 10, 0), (503, [float("nan")] * 10, 0), (504, rows[0][1], None), (505, [1.0], 0), (506, [], 0)]
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    fit = [r for r in rows if r[0] <= 500]
    units = np.array([r[1] for r in fit], float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([r[2] for r in fit])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    root = np.array([r[0] for r in fit])
    for _ in fit:
        root = np.where(linked, root[None, :], 10**6).min(axis=1)
    for i, (vec_id, _, _) in enumerate(fit):
        assert (got[vec_id].n_links, got[vec_id].component_id) == (linked[i].sum() - 1, root[i])
    assert all(got[i].n_links == 0 and got[i].kept for i in range(501, 507)) and len(got) == len(rows)
    assert vector_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_is_exact(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-9, 9, 40).astype(float).tolist(), 0) for i in range(300)]
    rows += [(300, rows[7][1], 0), (301, None, 0), (302, [float("inf")] * 40, 0), (303, [1.0], 0)]
    found = vector_search.top_matches(spark.createDataFrame(rows, SCHEMA), vector_search.F.col("vec_id") % 50 == 0)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    values = np.array([r[1] for r in rows[:301]])
    for q in range(0, 301, 50):
        score = values @ values[q]
        best = [i for i in np.lexsort((np.arange(301), -score)) if i != q][:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, score[i]) for i in best]
    assert len(got) == 35


def test_search_keeps_vectors_with_huge_components(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_ROWS", 7)
    rng = np.random.default_rng(6)
    rows = [(i, (rng.integers(-9, 9, 6) * 10.0 ** (9 if i % 10 == 0 else 30 if i == 33 else 0)).tolist(), "x") for i in range(60)]
    frame = spark.createDataFrame([*rows, rows[3]], "vec_id bigint, embedding array<double>, candidates string")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_matches(frame, vector_search.F.col("vec_id") % 25 == 0).collect()}
    whole = [[int(v) for v in r[1]] for r in rows]
    for q in (0, 25, 50):
        score = [max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(whole[q], x, strict=True)))) for x in whole]
        best = sorted((i for i in range(60) if i != q), key=lambda i: (-score[i], i))[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, score[i]) for i in best]
    assert vector_search.top_matches(frame.limit(0), vector_search.F.col("vec_id") >= 0).collect() == []


def held_out_scores(spark, folder, job):
    return job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()


def test_quality_on_held_out_documents(spark, sf001):
    rows = held_out_scores(spark, sf001, quality.quality_job)
    assert (rows.predicted == rows.quality).mean() >= 0.95


def test_toxicity_on_held_out_documents(spark, sf001):
    # This table has some thirty toxic examples to learn from, so rare insults stay unknown.
    rows = held_out_scores(spark, sf001, toxicity.toxicity_job)
    assert (rows.predicted == rows.toxic).mean() >= 0.93 and rows[rows.toxic == 0].predicted.sum() == 0


@pytest.fixture(scope="module")
def made_up_model():
    texts = [f"nice day number {i}. you are a zorgel today.\nbye" if i % 2 else f"nice day number {i}. you are a kind soul today.\nbye" for i in range(60)]
    return toxicity.fit_toxicity(texts, [i % 2 for i in range(60)])


def test_offending_sentence_is_located(docs, made_up_model):
    text = "A nice day. Oh you zorgel!\nbye now"
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs((1, text), (2, None), (3, ""), (4, "fine. " * 9000)), made_up_model).collect()}
    assert [text[s.start : s.end] for s in rows[1].offending] == ["Oh you zorgel!"] and rows[1].score > 0.7
    assert rows[2].score == rows[3].score == 0 and rows[4].score < 0.3
    kept = toxicity.without_toxic(docs((1, text), (2, None), (3, "x")), made_up_model)
    assert {r.doc_id for r in kept.collect()} == {2, 3} and "score" in kept.columns


def test_length_alone_is_not_toxic(docs, made_up_model):
    long = "fine\n" * 200_000
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs((1, long), (2, long + "you zorgel")), made_up_model).collect()}
    assert scores[1] == 0 and scores[2] > 0.7
    assert [r.doc_id for r in toxicity.without_toxic(docs((1, long), (2, long + "you zorgel")), made_up_model).collect()] == [1]


def test_scores_do_not_depend_on_neighbours():
    net = quality.ByteNetwork()
    texts = ["abc " * 200, None, "", "é" * 3000, "x"]
    alone = np.concatenate([net.score([t]) for t in texts])
    assert np.allclose(net.score(texts), alone, atol=1e-5) and np.isfinite(alone).all()
    assert (quality.fit_quality(["a", "b"], [1, 1]).score(texts) == 0.5).all()


@pytest.mark.parametrize("length", [1, 255, 256, 257, 1024, 1025, 1151, 1152, 1153, 5000])
def test_long_texts_score_like_short_ones(monkeypatch, length):
    rng = np.random.default_rng(length)
    text = (b"so it goes, so it goes. " * 300 + rng.integers(1, 127, 5000, np.uint8).tobytes())[-length - 900 :][:length]
    net = quality.ByteNetwork()
    whole = net.forward([text])[0][0]
    monkeypatch.setattr(quality, "SLICE", 4 * quality.HALF)
    assert net.forward_long(text) == pytest.approx(whole, abs=1e-4)
    assert net.score([text.decode(), "x"]) == pytest.approx([1 / (1 + np.exp(-whole)), net.score(["x"])[0]], abs=1e-4)


def test_training_sample_is_full_when_most_texts_are_long(spark, docs):
    from tillroll.llm.common import training_sample

    texts = docs(*((i, "short" if i % 10 == 0 else "long" * 10) for i in range(400)), (400, None))
    labels = spark.createDataFrame([(i, i % 20 // 10) for i in range(401)], "doc_id bigint, quality int")
    rows = training_sample(texts, labels, "quality", 12, 20).collect()
    assert len(rows) == 12 and {r.text for r in rows} == {"short"} and {r.label for r in rows} == {0, 1}


def test_toxicity_from_blank_texts_scores_close_to_zero():
    from tillroll.llm.toxicity import fit_toxicity

    assert fit_toxicity([" ", "\n \n", ""], [1, 0, 1]).weights.keys() <= {"\x01"}
    assert fit_toxicity([" ", ""], [1, 0]).weights == {}
