"""Whole-table runs against brute force over the odd sample: hashes, held-out parts, thresholds and columns."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from conftest import data_dir
from paysift.llm import queries

SPACE = r"[\x20\x09-\x0D]+"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def root():
    return data_dir("odd")


@pytest.fixture(scope="module")
def docs(spark, root):
    """Every row of the documents, with null texts as empty ones."""
    return [(r["doc_id"], r["text"] or "", r["source"], r["text"] is None) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_exact_duplicates(spark, root, docs):
    groups = defaultdict(list)
    for i, text, *_ in docs:
        groups[re.sub(SPACE, " ", text)].append(i)
    want = [(i, min(ids), len(ids), i == min(ids), sha256(text)) for text, ids in groups.items() for i in ids]
    assert _rows(queries.exact_duplicate_documents(spark, root)) == sorted(want, key=repr)


def test_near_duplicates(spark, root, docs):
    prints = {}
    for i, text, *_ in docs:
        words = [w for w in re.split(SPACE, re.sub("[A-Z]+", lambda m: m[0].lower(), text)) if w]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[at : at + 4]).encode(), 42) for at in range(max(1, len(words) - 3))] if words else [0]
        prints[i] = sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))
    ids, values = list(prints), np.array(list(prints.values()), dtype=np.uint64)
    near, names = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4, np.array(ids)
    while (moved := np.where(near, names[None, :], max(ids)).min(axis=1)).tolist() != names.tolist():
        names = moved
    assert _rows(queries.near_duplicate_documents(spark, root)) == sorted(((i, f"{prints[i]:016x}", int(n)) for i, n in zip(ids, names)), key=repr)


def test_secrets(spark, root, docs):
    patterns = (
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24))
    want = {}
    for i, text, *_ in docs:
        spans = [(m.start(), rank, name, m.end()) for rank, (name, pattern, keep) in enumerate(patterns) for m in re.finditer(pattern, text, re.ASCII) if keep(m)]
        counts = [sum(s[1] == rank for s in spans) for rank in range(3)]
        want[i] = (*counts, sha256(",".join(f"{name}:{a}:{b}" for a, _, name, b in sorted(spans))))
    found = queries.document_secrets(spark, root).collect()
    assert {r["doc_id"]: tuple(r)[1:5] for r in found} == want and any(n for n, *_ in want.values())
    assert all(r["spans"].count(":") // 2 >= r["n_assign"] + r["n_access"] + r["n_hex"] for r in found)


def test_benchmark_contamination(spark, root, docs):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item in spark.read.parquet(f"{root}/benchmark.parquet").collect():
        found = words(item["text"])
        for at in range(max(1, len(found) - 12) if found else 0):
            windows[tuple(found[at : at + 13])].add(str(item["item_id"]))
    want = []
    for i, text, *_ in docs:
        found, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(found) - size + 1):
                if (window := tuple(found[at : at + size])) in windows:
                    hit |= set(range(at, at + size))
                    items |= windows[window]
        want.append((i, len(found), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(found)))
    assert _rows(queries.benchmark_contamination(spark, root)) == sorted(want, key=repr) and any(w[-1] for w in want)


def test_source_mix(spark, root, docs):
    sizes = {i: len([w for w in re.split(SPACE, text) if w]) for i, text, *_ in docs}
    total = defaultdict(int)
    for i, _, source, _ in docs:
        total[source] += sizes[i]
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    target, free = {}, set(order)
    while True:  # sources over their limit are fixed at it, and the rest is shared again
        left = sum(total.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * total[s]}
        if not over:
            target |= share
            break
        target |= {s: 3 * total[s] for s in over}
        free -= over
    source, taken = {i: s for i, _, s, _ in docs}, defaultdict(int)
    for r in queries.source_mix(spark, root).collect():
        of = source[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (sizes[r["doc_id"]], total[of]) and r["target"] == pytest.approx(target[of])
        assert r["taken"] % max(r["size"], 1) == 0 and r["taken"] <= 3 * r["size"]
        taken[of] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 0.01 * total[s] + 10 for s in order)


def test_archived_pages(spark, root):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    last = {}
    for i in sorted(pages):
        last[pages[i]] = i
    want = []
    for i, payload in pages.items():
        revisit = len(payload) >= 1000 and last[payload] != i
        want.append((i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", last[payload] if revisit else None))
    found = queries.archived_pages(spark, root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert _rows(found) == sorted(want, key=repr)


@pytest.mark.parametrize("run,label,parts,held,threshold", [
    (queries.document_languages, None, 4, 2, None), (queries.document_toxicity, "toxic", 3, 1, 0.7), (queries.document_quality, "quality", 5, 0, 0.3)])
def test_held_out_labels_have_no_influence(spark, root, docs, tmp_path, run, label, parts, held, threshold):
    """Wrong labels on all held-out documents leave every score as it was."""
    is_held = F.crc32(F.col("doc_id").cast("string")) % parts == held
    for name in ("documents", "labels"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        if name == "labels" and label:
            table = table.withColumn(label, F.when(is_held, 1 - F.col(label)).otherwise(F.col(label)))
        if name == "documents":
            lang = F.when(is_held, F.lit("xx")).otherwise(F.col("lang")) if label is None else F.lit(None).cast("string")
            table = table.withColumns({"lang": lang, "source": F.lit("moved")})
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = _rows(run(spark, root))
    assert found == _rows(run(spark, str(tmp_path)))
    assert {r[0]: r[1] for r in found} == {i: zlib.crc32(str(i).encode()) % parts == held for i, *_ in docs}
    if threshold:
        assert all(0 <= score <= 1 and predicted == (score >= threshold) for _, _, score, predicted in found)
    else:
        letters = {i: any(map(str.isalpha, text)) for i, text, *_ in docs}
        assert all((lang == "und") == (not letters[i]) for i, _, lang, _ in found)


def test_fill_in_middles(spark, root, docs):
    found = {r["doc_id"]: r for r in queries.filled_in_middles(spark, root).collect()}
    assert len(found) == len(docs)
    for i, text, *_ in docs:
        r, lines = found[i], re.findall(r"[^\n]*\n|[^\n]+", text)
        h = [int(sha256(f"7:{i}")[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        form = "plain" if not text or re.search("<[PSM]>", text) else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "spm": f"<S>{suffix}<P>{prefix}<M>{middle}", "psm": f"<P>{prefix}<S>{suffix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert tuple(r) == (i, len(lines), form, *sizes, sha256(output), sha256(text))


def _vectors(spark, root):
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    return {r["vec_id"]: (r["label"], np.array(r["embedding"], float)) for r in rows
            if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])}, len(rows)


def test_hard_negatives(spark, root):
    vectors, _ = _vectors(spark, root)
    vectors = {i: ((label + 1) % 10 if i % 7 == 0 else label, np.floor(256 * v).astype(int)) for i, (label, v) in vectors.items() if label is not None}
    want = []
    for a in (i for i in vectors if i % 50 == 0):
        order = sorted((-int(v @ vectors[a][1]), i) for i, (_, v) in vectors.items() if i != a)
        for score, p in [x for x in order if vectors[x[1]][0] == vectors[a][0]][:5]:
            inside = [x for x in order if vectors[x[1]][0] != vectors[a][0] and -50 * score <= -100 * x[0] <= -95 * score]
            want += [(a, p, n + 1, i, -score, -s) for n, (s, i) in enumerate(inside[:3])]
    assert _rows(queries.mined_hard_negatives(spark, root)) == sorted(want, key=repr)


def test_near_vectors(spark, root):
    vectors, count = _vectors(spark, root)
    found = queries.near_duplicate_vectors(spark, root).collect()
    units = np.array([v / np.linalg.norm(v) for _, v in vectors.values()])
    links = dict(zip(vectors, ((units @ units.T >= 0.95).sum(axis=1) - 1).tolist()))
    assert {r["vec_id"]: r["n_links"] for r in found} == {r["vec_id"]: links.get(r["vec_id"], 0) for r in found} and len(found) == count
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
