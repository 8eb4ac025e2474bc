"""Document operators against brute force, on small rows made up for the tests."""

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from parcelflow.llm import contamination, golay, jobs, line_runs, passages, secret_scan, simhash
from parcelflow.llm.shared import meeting_groups
from parcelflow.llm.suffixes import leading_words, suffix_array

SCHEMA = "doc_id long, text string, note string, _row int, tokens string"


def frame(spark, texts, ids=None):
    """Documents with columns that clash with names the operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in zip(ids, texts)], SCHEMA)


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def corpus(seed=1):
    """Copies, near copies, shared passages, repeated lines and odd texts."""
    rng = random.Random(seed)
    base = [prose(rng, rng.randrange(20, 120)) for _ in range(25)]
    shared = [prose(rng, 14) for _ in range(4)]
    texts = base + base[:6]
    for t in base[:12]:
        words = t.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(t[:100] + "\n" + rng.choice(shared) + "\n" + rng.choice(shared) + "\n\n" + prose(rng, 9))
    lines = "\n".join(["same line one", "same line two", "", "same line four"])
    texts += [lines, "top\n" + lines, lines + "\n" + lines, "a" * 300, "ba" * 90 + "a" * 120, None, None, "", " \n\t ",
              "é" * 60 + "z", "x" + "é" * 60, "one", "ONE", prose(rng, 5000)]
    return texts


# SimHash

def true_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    grams = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, linked):
    group = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if linked(a, b):
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_near_duplicates_match_all_pairs(spark):
    texts = corpus()
    got = {r[0]: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    prints = [true_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == groups_of(prints, lambda a, b: (a ^ b).bit_count() <= 4)


def test_every_pair_within_four_bits_shares_a_key():
    rng = random.Random(2)
    for _ in range(1500):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randrange(5)):
            b ^= 1 << bit
        rows, keys = simhash.search_keys(np.array([a, b], np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_golay_words_one_bit_apart_share_a_codeword():
    assert np.bincount(golay.error_patterns().max(axis=1) > 0).sum() == 2048
    words = np.random.default_rng(3).integers(0, 1 << 23, 2000)
    for bit in range(23):
        a, b = golay.nearby_codewords(words), golay.nearby_codewords(words ^ (1 << bit))
        assert (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).all()


def test_large_groups_of_fingerprints_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    rng = random.Random(4)
    centre, values = rng.getrandbits(62), []
    for _ in range(60):
        values.append(centre ^ sum(1 << b for b in rng.sample(range(62), 3)))
    rows = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    links = simhash.fingerprint_links(rows)
    got = dict(simhash.components(links).collect())
    assert [got.get(i, i) for i in range(60)] == groups_of(values, lambda a, b: (a ^ b).bit_count() <= 4)


def test_removing_near_duplicates_keeps_one_row_and_all_columns(spark):
    docs = frame(spark, ["a b c d e", "a b c d e", "a b c d e", "other words here now", None, None], [3, 1, 1, 5, None, 7])
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.where("doc_id is not null").collect()) == [1, 5, 7]
    assert kept.where("doc_id is null").count() == 1
    assert simhash.near_duplicates(frame(spark, []).limit(0)).count() == 0


# Contamination

def true_hits(text, items, n=13):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        for window in [w[i:i + n] for i in range(max(len(w) - n + 1, 1))] if w else []:
            for i in range(len(doc) - len(window) + 1):
                if doc[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    if item is not None:
                        found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_contaminated_words_match_a_plain_search(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, rng.randrange(13, 40), 60)) for i in range(12)]
    items += [(20, "Short item"), (21, "é"), (22, None), (23, "?!"), (24, items[0][1]), (None, items[1][1]), (25, "w1 w1 w1")]
    texts = corpus(6)
    for i in range(20):
        words = items[i % 12][1].upper().split()
        at = rng.randrange(len(words))
        texts.append(prose(rng, 30, 60) + ", " + ".".join(words[at // 2:]) + " - " + prose(rng, 3, 60))
    texts += ["a short ITEM, short-item", "é É é", "w1 " * 40]
    bench = spark.createDataFrame(items, "item_id long, text string")
    ids = [*range(len(texts) - 1), None]
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in
           contamination.contaminated_words(frame(spark, texts, ids), bench).collect()}
    assert got == {i: true_hits(t, items) for i, t in zip(ids, texts)}


def test_contamination_with_empty_tables_and_repeated_rows(spark):
    bench = spark.createDataFrame([(1, "some benchmark words")], "item_id long, text string")
    docs = frame(spark, ["some benchmark words", "some benchmark words", "nothing"], [1, 1, 1])
    rows = contamination.contaminated_words(docs, bench).collect()
    assert sorted(r["n_hit"] for r in rows) == [0, 3, 3]
    assert {r["n_hit"] for r in contamination.contaminated_words(docs, bench.limit(0)).collect()} == {0}
    assert contamination.without_contaminated(docs.where("text = 'nothing'"), bench).count() == 1
    assert contamination.contaminated_words(docs.limit(0), bench).count() == 0


# Repeated passages

def true_cut(texts, length=50):
    data, seen, out = [(t or "").encode() for t in texts], set(), []
    for d in data:
        starts = {d[i:i + length] for i in range(len(d) - length + 1)}
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if d[i:i + length] in seen:
                gone[i:i + length] = True
        seen |= starts
        out.append((bytes(b for b, g in zip(d, gone) if not g), int(gone.sum()),
                    int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))).sum()) if len(d) else 0))
    return out


@pytest.mark.parametrize("rows", [200_000, 7])
def test_repeated_passages_match_a_plain_search(spark, monkeypatch, rows):
    monkeypatch.setattr(passages, "ROWS", rows)
    texts = corpus(7)
    got = {r[0]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in
           passages.without_repeated_passages(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == true_cut(texts)


@pytest.mark.parametrize("crowd", [0, 5])
def test_passages_in_very_many_documents_are_spread_over_tasks(spark, monkeypatch, crowd):
    one_task = passages._repeats

    def watched(batches, length):
        files = Counter()

        def counted():
            for batch in batches:
                files.update(batch.column("file").to_pylist())
                assert max(files.values(), default=0) <= 2 * crowd
                yield batch
        yield from one_task(counted(), length)

    monkeypatch.setattr(passages, "CROWD", crowd, raising=False)
    monkeypatch.setattr(passages, "_repeats", watched)
    rng = random.Random(3)
    shared = prose(rng, 30)
    texts = [prose(rng, 12) + " " + shared + " " + prose(rng, 12) for _ in range(40)]
    texts += corpus(7) if crowd == 0 else []
    got = {r[0]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in
           passages.without_repeated_passages(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == true_cut(texts)


def test_passages_of_rows_without_or_with_repeated_keys(spark):
    a, b = "p" * 30 + "q" * 40, "r" * 30 + "s" * 40
    rows = passages.without_repeated_passages(frame(spark, [a, a, b, b, None], [1, 1, 1, None, None])).collect()
    assert sorted((r[0] or 0, r["n_removed"]) for r in rows) == [(0, 0), (0, 70), (1, 0), (1, 0), (1, 0)]


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(8)
    for size, letters in ((1, 2), (2, 1), (300, 1), (500, 2), (2000, 4), (700, 256)):
        text = rng.integers(0, letters, size).astype(np.uint8)
        got = suffix_array(text, leading_words(text), size + 8)
        assert got.tolist() == sorted(range(size), key=lambda i: text[i:].tobytes())


# Repeated runs of lines

def test_repeated_lines_match_a_plain_search(spark):
    texts, n = corpus(9), 3
    seen, want = set(), []
    for t in texts:
        lines, gone, own = (t or "").split("\n"), set(), set()
        for i in range(len(lines) - n + 1):
            run = tuple(x if x.strip() else "" for x in lines[i:i + n])
            if run in seen or run in own:
                gone.update(range(i, i + n))
            own.add(run)
        seen |= own
        want.append(None if t is None else "\n".join(x for i, x in enumerate(lines) if i not in gone))
    got = {r["doc_id"]: r["text"] for r in line_runs.without_repeated_lines(frame(spark, texts), lines=n).collect()}
    assert [got[i] for i in range(len(texts))] == want


@pytest.mark.parametrize("least", [50, 12, 0])
def test_short_runs_count_by_the_text_they_hold(spark, least):
    long, half = "a line that alone holds more than fifty bytes of text", "half of what is needed here"
    texts = corpus(9) + [long, f"top\n{long}\nend", f"{half}\n{half} too", f"x\n{half}\n{half} too\ny", f"u\n{half}\nv",
                         "short", "short", "short\nother", "short\nother", "a\nshort\nb\nc", "", " ", long + "\n" + long]
    seen, want = set(), []
    for t in texts:
        lines, gone, own = [x if x.strip() else "" for x in (t or "").split("\n")], set(), set()
        for n in (1, 2, 3):
            for i in range(len(lines) - n + 1):
                run = tuple(lines[i:i + n])
                held = sum(len(x.strip().encode()) for x in run)
                if n < 3 and held < max(least, 1):
                    if n < len(lines) or not held:
                        continue
                    run = ("whole", run)
                if run in seen or run in own:
                    gone.update(range(i, i + n))
                own.add(run)
        seen |= own
        want.append(None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone))
    rows = line_runs.without_repeated_lines(frame(spark, texts), min_bytes=least).collect()
    got = {r["doc_id"]: r["text"] for r in rows}
    assert [got[i] for i in range(len(texts))] == want


def test_line_job_deletes_long_single_lines_and_short_copies(spark, tmp_path):
    long = "a line that alone holds more than fifty bytes of text"
    frame(spark, [long, f"top\n{long}\nend", "short", "short", "a\nshort\nb"]).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r["text"] for r in jobs.deduplicated_lines(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(5)] == [long, "top\nend", "short", "", "a\nshort\nb"]


# Secrets. All keys and tokens below are made up for the test.

def _asn1(tag, content):
    return bytes([tag]) + (bytes([len(content)]) if len(content) < 128 else b"\x82" + len(content).to_bytes(2, "big")) + content


def test_structures_are_confirmed_before_they_are_reported():
    rsa = _asn1(0x30, _asn1(2, b"\0") + b"".join(_asn1(2, bytes([7] * n)) for n in (64, 3, 64, 32, 32, 32, 32, 32)))
    token = ".".join(base64.urlsafe_b64encode(p).decode().rstrip("=") for p in
                     (b'{"alg":"HS256","typ":"JWT"}', b'{"sub":"made up"}', b"0123456789abcdef0123456789abcdef"))
    key = base64.b64encode(rsa).decode()
    wrapped = "\n".join(key[i:i + 64] for i in range(0, len(key), 64))

    def kinds(text):
        return [secret_scan.KINDS[k] for _, k, _ in secret_scan.secret_spans(text)]

    assert kinds(f"see {token} here") == ["signed_token"]
    assert kinds(f"see {token[:8]}x{token[9:]} here") == []
    assert kinds(f"BEGIN\n{wrapped}\nEND") == ["private_key"]
    assert kinds(f"BEGIN\n{wrapped[:-70]}\nEND") == []
    assert "private_key" in kinds("key " + rsa.hex().upper())
    ssh = b"openssh-key-v1\0" + b"".join(len(p).to_bytes(4, "big") + p for p in (b"none", b"none", b"")) + b"\0\0\0\1" + b"k" * 60
    assert kinds(base64.b64encode(ssh).decode()) == ["private_key"]
    assert kinds("token=secret: abcdefghijklmnop") == []
    assert secret_scan.secret_spans("é API_KEY = 'abcdefghijkl' AKIA" + "B" * 14) == [(2, 0, 25), (27, 1, 45)]


def test_keys_end_where_their_length_says():
    ed25519 = _asn1(0x30, _asn1(2, b"\0") + _asn1(0x30, _asn1(6, b"\x2b\x65\x70")) + _asn1(4, _asn1(4, bytes(range(32)))))
    rsa = _asn1(0x30, _asn1(2, b"\0") + b"".join(_asn1(2, bytes([7] * n)) for n in (64, 3, 64, 32, 32, 32, 32, 32)))
    ssh = b"openssh-key-v1\0" + b"".join(len(p).to_bytes(4, "big") + p for p in (b"none", b"none", b"")) + b"\0\0\0\1"
    ssh += b"".join(len(p).to_bytes(4, "big") + p for p in (b"p" * 51, b"k" * 90))
    assert len(ed25519) == 48
    for data in (ed25519, rsa, ssh):
        key = base64.b64encode(data).decode()
        lines = [key[i:i + 64] for i in range(0, len(key), 64)]
        for wrap in ("\n", "\r\n", "\n    ", "\\n", "\\r\\n"):
            text = wrap.join(["-----BEGIN-----", *lines])
            for after in ("", f"{wrap}host: x", f"{wrap}-----END-----"):
                assert secret_scan.encoded_keys(text + after) == [(15 + len(wrap), len(text))]
    key = base64.b64encode(ed25519).decode()
    assert secret_scan.encoded_keys(f"{key}\n{key}\nhost") == [(0, 64), (65, 129)]


def test_secrets_of_odd_rows(spark):
    rows = secret_scan.find_secrets(frame(spark, [None, "", "f" * 16, "f" * 15], [None, 1, 2, 2])).collect()
    assert sorted(len(r["spans"]) for r in rows) == [0, 0, 0, 1]


def test_secret_digest_lists_base_spans(spark, tmp_path):
    frame(spark, ["x 0123456789abcdef secret: 0123456789abcdef"]).write.parquet(str(tmp_path / "documents.parquet"))
    row = jobs.secrets(spark, str(tmp_path)).first()
    spans = "hex:2:18,assign:19:43,hex:27:43"
    assert (row["n_assign"], row["n_hex"], row["spans"]) == (1, 2, spans)
    assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def test_multiplied_rows_are_not_broadcast(spark):
    few = spark.range(50).groupBy("id").count()
    rows = few.select("id", F.explode(F.sequence(F.lit(0), F.lit(99))).alias("key"))
    met = meeting_groups(rows, ["key"], "id", 1000)
    assert len(met.collect()) == 5000
    assert "BroadcastHashJoin" not in met._jdf.queryExecution().executedPlan().toString()


def test_fingerprints_are_compared_without_a_broadcast(spark):
    classes = spark.range(64).select(F.col("id").alias("node"), F.col("id").alias("fingerprint"))
    links = simhash.fingerprint_links(classes)
    assert {n for pair in links.collect() for n in pair} == set(range(64))
    assert "BroadcastHashJoin" not in links._jdf.queryExecution().executedPlan().toString()


def test_tables_as_long_as_the_documents_are_not_broadcast(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("one two three four"), F.col("id") % 20).alias("text"))
    items = spark.createDataFrame([(1, "one two three four 7")], "item_id long, text string")
    kept = simhash.without_near_duplicates(docs)
    clean = contamination.without_contaminated(docs, items)
    assert kept.count() <= 20 and clean.count() == 38
    for found in (kept, clean):
        found.collect()
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
