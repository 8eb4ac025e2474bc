"""Hash trees, hard negatives and repeated runs of words against brute force, on small rows made up for the tests."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelflow.llm import hard_negatives, hash_tree, repeated_runs
from tests.llm.test_documents import corpus, frame


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root over some nodes and the siblings of each, level by level."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 16):
            for k, members in enumerate(below[i:i + 16]):
                for leaf in members:
                    siblings[leaf] += nodes[i:i + 16][:k] + nodes[i:i + 16][k + 1:]
        below = [sum(below[i:i + 16], []) for i in range(0, len(nodes), 16)]
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


TREE = "doc_id long, source string, text string, received string, hash string, `group` int"


def test_proofs_match_a_tree_built_in_one_piece(spark):
    # One source is large enough for two tiers of builders; others hold one row, 16 and 17.
    names = ["big"] * 4200 + ["one"] + ["run"] * 16 + ["more"] * 17 + [None] * 3 + ["é", ""]
    rows = [(i * 7 % 5003, name, None if i % 50 == 0 else "" if i % 50 == 1 else f"Text {i}") for i, name in enumerate(names)]
    altered = [(*r, (r[2] or "").lower() if r[0] % 5 == 0 and r[2] is not None else r[2], "x", 1) for r in rows]
    got = hash_tree.proofs(spark.createDataFrame(altered, TREE).repartition(7), ["doc_id", "source", "text"], ["doc_id", "source", "received"])
    groups = {}
    for i, name, text in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(name, []).append((i, digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, name, text)])))
    order = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    own = {name: tree([h for _, h in groups[name]]) for name in order}
    root, top = tree([own[name][0] for name in order])
    same = {r[0]: r[2] == r[3] for r in altered}
    want = {i: (leaf, own[name][0], root, "".join(below + above), same[i])
            for name, above in zip(order, top) for (i, leaf), below in zip(groups[name], own[name][1])}
    found = got.select("doc_id", "leaf", "subroot", "root", F.array_join("steps", ""), "verified").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == want


def test_log_positions_follow_the_order_of_completion():
    for count in (1, 2, 16, 17, 33, 256, 257, 300):
        levels = hash_tree.levels_above(count)
        leaves = [digest(str(i)) for i in range(count)]
        log, nodes = hash_tree.completed(leaves, levels), leaves
        for level in range(levels + 1):
            for i, node in enumerate(nodes):
                at = 64 * hash_tree.position(level, i, count, levels)
                assert log[at:at + 64] == node
            nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]


def test_proofs_of_odd_rows(spark):
    rows = [(None, None, None, None, None, None), (None, None, None, None, None, None), (1, "a", "x" * 300_000, "x", "h", 2), (1, "a", "y", "y", "h", 2)]
    docs = spark.createDataFrame(rows, TREE)
    got = hash_tree.proofs(docs, ["doc_id", "text"], ["doc_id", "received"]).collect()
    assert len(got) == 4 and len({r["root"] for r in got}) == 1
    assert sorted(r["verified"] for r in got) == [False, True, True, True]
    assert hash_tree.proofs(docs.limit(0), ["doc_id", "text"]).count() == 0
    alone = hash_tree.proofs(docs.where("text = 'y'"), ["doc_id", "text"]).first()
    assert alone["verified"] and alone["steps"] == [] and alone["leaf"] == alone["root"]


def true_negatives(rows, is_anchor):
    used = [(k, str(label), [int(np.floor(256 * x)) for x in v]) for k, v, label, _ in rows
            if None not in (k, v, label) and None not in v and np.isfinite(v).all()]
    found = []
    for i, (anchor, label, a) in enumerate(used):
        if not is_anchor(anchor):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(a, v)), k, other) for j, (k, other, v) in enumerate(used) if j != i)
        for best, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 30 * -best <= 100 * -r[0] <= 90 * -best][:10]
            found += [(anchor, positive, n + 1, k, -best, -s) for n, (s, k, _) in enumerate(near)]
    return sorted(found)


VECTORS = "vec_id long, embedding array<double>, label int, `row` string"


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 12))
    vectors = [(centres[i % 6] * rng.integers(1, 4) + rng.standard_normal(12) * 0.4 * (i % 3)).tolist() for i in range(400)]
    vectors += [[0.0] * 12, None, [], [float("nan")] * 12, [None] * 12, [1.0, 2.0], [3e9] * 12, [-3e9] * 12, [float("inf")], vectors[4]]
    rows = [(i, v, None if i % 31 == 0 else i % 4, "x") for i, v in enumerate(vectors)] + [(8, vectors[8], 0, "y"), (None, vectors[2], 1, "x")]
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    want = true_negatives(rows, lambda k: k % 8 == 0 or k > 400)
    is_anchor = (F.col("vec_id") % 8 == 0) | (F.col("vec_id") > 400)
    assert len(want) > 1000
    assert sorted(map(tuple, hard_negatives.hard_negatives(table, is_anchor).collect())) == want
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    assert sorted(map(tuple, hard_negatives.hard_negatives(table, is_anchor).collect())) == want
    assert hard_negatives.hard_negatives(table.limit(0), is_anchor).count() == 0


def test_score_bounds_hold():
    rng = np.random.default_rng(6)
    rows = np.floor(rng.standard_normal((200, 8)) * rng.integers(1, 3000, (200, 1)))
    directions = hard_negatives._directions(8)
    norm = np.linalg.norm(rows, axis=1)
    angles = np.arccos(np.clip(rows @ directions / np.maximum(norm, 1)[:, None], -1, 1))
    none = np.zeros(0, np.int64)
    anchors = hard_negatives.Anchors(none, none, rows, norm, angles, none, none, none)
    for start in range(0, 200, 5):
        low, high = anchors.bounds(norm[start:start + 5], angles[start:start + 5])
        found = rows @ rows[start:start + 5].T
        assert (found >= low[:, None]).all() and (found <= high[:, None]).all()


def true_repeats(texts, words):
    """Remaining and removed words of each text, texts in the order of their ids."""
    seen, out = set(), []
    for text in texts:
        split = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        gone = set()
        for i in range(len(split) - words + 1):
            run = tuple(split[i:i + words])
            if run in seen:
                gone.update(range(i, i + words))
            seen.add(run)
        out.append((" ".join(w for i, w in enumerate(split) if i not in gone), len(split), len(gone)))
    return out


@pytest.mark.parametrize("words", [20, 4])
def test_repeated_runs_match_brute_force(spark, words):
    texts = corpus(7) + ["a " * 500, "a " * 30 + "b", "a b " * 40, " ".join(f"n{i}" for i in range(19))] + [" ".join(f"n{i}" for i in range(k, 60)) for k in (3, 0, 8)]
    common = " ".join(f"c{i}" for i in range(25))
    texts += [f"x{i} y{i % 7} {common} z{i % 5} w{i}" for i in range(60)]
    got = {r[0]: tuple(r)[1:] for r in repeated_runs.without_repeated_runs(frame(spark, texts).repartition(6), words=words).collect()}
    assert [got[i] for i in range(len(texts))] == true_repeats(texts, words)


def test_repeated_runs_of_odd_rows(spark):
    run = " ".join(f"w{i}" for i in range(20))
    docs = frame(spark, [run, run, "q " + run, run, None, ""], [5, 5, 5, None, None, None])
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in repeated_runs.without_repeated_runs(docs).collect())
    # The two equal rows share a result; one of the texts of document 5 comes first and stays whole.
    assert got[:4] == [(0, 0, 0), (0, 0, 0), (0, 20, 20), got[3]]
    assert sorted(r[2] for r in got[3:]) in ([0, 0, 20], [0, 20, 20])
    assert repeated_runs.without_repeated_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        repeated_runs.without_repeated_runs(docs, words=5)
