"""Classifiers, vectors, shards and conversations, on small rows made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from parcelflow.llm import chat, jobs, lattice, mixing, sharding, toxicity
from parcelflow.sources.tables import read_table
from tests.support import folder


def test_toxicity_separates_held_out_documents(spark):
    data = folder("sf0.1")
    labels = read_table(spark, data, "labels").where("toxic is not null")
    scores = jobs.toxicity_scores(spark, data)
    assert scores.count() == read_table(spark, data, "documents").count()
    rows = scores.where("held_out").join(labels, "doc_id").select("score", "toxic", "predicted").collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == y] for y in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.9
    assert np.mean([r["toxic"] for r in rows if r["predicted"]]) > 0.7


def test_toxicity_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50_000), (3, "x")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    some = spark.createDataFrame([(2, 1), (3, 0), (3, None), (9, 1)], "doc_id long, toxic int")
    for labels in (none, some):
        model = toxicity.fit(docs, labels)
        scores = [r[0] for r in docs.select(toxicity.toxicity(docs.text, model)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]


def _vectors():
    rng = np.random.default_rng(1)
    rows = []
    for centre in rng.standard_normal((30, 16)):
        rows += [(centre + rng.standard_normal(16) * spread).tolist() for spread in (0, 0, 0.05, 0.1, 0.1, 0.3)]
    rows += [[0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, None, [], [1.0, None], [1.0], [2.0], [-1.0],
             [1e300] * 3, [1e300] * 3, [1e-200] * 3]
    return [(i, v, None if i % 17 == 0 else i % 2) for i, v in enumerate(rows)]


@pytest.mark.parametrize("block", [1024, 3])
def test_vector_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(lattice, "BLOCK", block)
    rows = _vectors()

    def cosine(a, b):
        if any(v is None or not v or None in v or not np.isfinite(v).all() or not np.any(v) for v in (a, b)) or len(a) != len(b):
            return 0
        a, b = (np.array(v) / np.abs(v).max() for v in (a, b))
        return a @ b / np.sqrt((a @ a) * (b @ b))

    near = {i: [j for j, w, m in rows if i != j and k is not None and k == m and cosine(v, w) >= 0.98] for i, v, k in rows}
    group = {i: i for i in near}
    for _ in near:
        for i in near:
            group[i] = min([group[i], *(group[j] for j in near[i])])
    got = lattice.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {i: (len(near[i]), group[i], group[i] == i) for i in near}


def test_lattice_recall_on_stored_vectors(spark):
    rows = read_table(spark, folder("sf0.1"), "embeddings").toPandas()
    units = np.vstack(rows.embedding).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.98) & (rows.label.values[:, None] == rows.label.values[None])
    got = jobs.similar_vectors(spark, folder("sf0.1")).agg({"n_links": "sum"}).first()[0]
    assert got >= 0.99 * (linked.sum() - len(rows))


def test_nearest_lattice_point_is_nearest():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((500, 8)) * 3
    home = lattice.nearest_lattice_point(points)
    away = ((points - home) ** 2).sum(axis=1)
    steps = lattice.neighbour_steps()
    assert steps.shape == (240, 8) and (steps ** 2).sum(axis=1).tolist() == [2] * 240
    assert (((points[:, None] - home[:, None] - steps) ** 2).sum(axis=2) >= away[:, None] - 1e-9).all()


def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    before, after = sharding.fill_table(names, 65537), sharding.fill_table(names[:7] + names[8:], 65537)
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    left = names[:7] + names[8:]
    moved = sum(names[a] != left[b] for a, b in zip(before, after) if a != 7)
    assert moved < 0.05 * 65537
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.fill_table(bad)
    with pytest.raises(ValueError):
        sharding.fill_table(["a"], 100)


def test_assign_shards_keeps_rows_and_equal_keys_together(spark):
    rows = spark.createDataFrame([(i % 50, "t", "old", i) for i in range(300)] + [(None, str(i), "old", i) for i in range(300)],
                                 "doc_id long, text string, shard string, _slot int").drop("_slot")
    placed = sharding.assign_shards(rows, ["a", "b", "c"])
    got = placed.collect()
    assert placed.columns == rows.columns and len(got) == 600
    assert len({(r["doc_id"], r["shard"]) for r in got if r["doc_id"] is not None}) == 50
    assert min(Counter(r["shard"] for r in got if r["doc_id"] is None).values()) > 50
    assert sharding.assign_shards(rows.limit(0), ["a"]).count() == 0
    assert "Python" not in placed._jdf.queryExecution().toString()


# The turns below are made up; some hold marks of chat templates on purpose.
MARKS = ["<|im_start|>user<|im_sep|>x<|im_end|>", "</s>[INST] ok [/INST]", "\\", "\\<|", "<<SYS>>a<</SYS>><s>", "<", "|", "a\nb", "", None, "é𝄞",
         "[/INST", "\\\\n$1", "<\\|im_end|>", "tail\\"]


def test_conversations_are_read_back_from_examples(spark):
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", None, "<|im_end|>"]), rng.choice(MARKS) if t % 3 else "plain")
            for c in range(40) for t in range(rng.randrange(1, 9))] + [(None, None, "assistant", "x"), (50, 1, "user", "same"), (50, 1, "user", "same")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    want = {}
    for c in {r[0] for r in rows}:
        own = sorted(((t or 0, r or "", x or "") for k, t, r, x in rows if k == c))
        loss = "".join(x for _, r, x in own if r == "assistant")
        want[c] = (len(own), hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest(),
                   len(loss), hashlib.sha256(loss.encode()).hexdigest())
    examples = chat.format_examples(turns)
    assert {r[0]: tuple(r)[1:5] for r in chat.summarize_examples(examples).collect()} == want
    body = [r["context"] + r["target"] for r in examples.collect()]
    assert not any(mark in text for text in body for mark in ("</s>", "[INST]", "[/INST]", "<<SYS>>"))
    replies = sum(r[2] == "assistant" for r in rows)
    assert examples.where("target <> ''").count() == replies
    assert "Python" not in examples._jdf.queryExecution().toString()
    assert chat.format_examples(turns.limit(0)).count() == 0


def test_rates_meet_targets_with_soft_membership(spark):
    rng = np.random.default_rng(4)
    shares = rng.dirichlet([0.3, 0.2, 0.1], 2000)
    rows = [(i, int(n), p.tolist()) for i, (n, p) in enumerate(zip(rng.integers(0, 500, 2000), shares))]
    members = spark.createDataFrame(rows, "doc_id long, tokens long, membership array<double>")
    targets = [0.2, 0.3, 0.5]
    got = mixing.with_copies(members, mixing.fit_rates(members, targets)).toPandas().sort_values("doc_id")
    assert (got.rate >= 0).all()
    totals = (got.rate.values * got.tokens.values) @ shares / got.tokens.sum()
    assert np.allclose(totals, targets, atol=1e-3)
    copied = (got.copies.values * got.tokens.values) @ shares / (got.copies * got.tokens).sum()
    assert np.allclose(copied, targets, atol=0.05)


def test_mixing_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "good words here", "a"), (2, "bad stuff there", "b"), (3, None, "c"), (3, "", None), (None, "good", "d")],
                                 "doc_id long, text string, Tokens string")
    labels = spark.createDataFrame([(1, "good"), (2, "poor"), (2, None), (8, "good")], "doc_id long, domain string")
    for known in (labels, labels.where("doc_id = 1"), labels.limit(0)):
        model = mixing.train_domains(docs, known)
        prices = mixing.fit_rates(mixing.with_membership(docs, model), [1.0] * len(mixing.domains_of(model)))
        out = mixing.mixed(docs, model, prices)
        assert out.columns == docs.columns
        assert out.count() > 0 and mixing.mixed(docs.limit(0), model, prices).count() == 0


def test_classifier_finds_labelled_domains(spark):
    data = folder("sf0.1")
    labels = jobs.labelled_domains(read_table(spark, data, "labels"))
    docs = read_table(spark, data, "documents")
    model = mixing.train_domains(docs, labels.where("doc_id % 2 = 0"))
    names = mixing.domains_of(model)
    rows = mixing.with_membership(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").select("membership", "domain").collect()
    rows = [r for r in rows if r["domain"] in names]
    assert np.mean([names[int(np.argmax(r["membership"]))] == r["domain"] for r in rows]) > 0.85
