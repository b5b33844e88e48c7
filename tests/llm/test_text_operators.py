"""Text operators against brute force, exact round trips and held-out labels, on small rows that hold odd cases.

All texts, conversations and credentials here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.llm import chat, decontamination, exact_duplicates, language, mixing, near_duplicates, quality, secrets, toxicity, warc

DOCS = "doc_id long, text string, lang string, source string, size int, overlap string"


def some_docs(spark, n=120, seed=1):
    """Random texts with copies, near copies, nulls, blanks, one long text, a repeated row and clashing column names."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(n)]
    texts += [None, None, "", " \t", "ß 😀 é", texts[3], texts[3].replace(" ", "\n "), texts[5] + " zz", " ".join(rng.choices(words, k=70_000))]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", None]), 7, "mine") for i, t in enumerate(texts)]
    rows += [rows[4], (None, texts[6], None, None, None, None)]
    return spark.createDataFrame(rows, DOCS), rows


def test_exact_duplicates_match_brute_force(spark):
    docs, rows = some_docs(spark)
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row[0])
    want = sorted((str(i), hashlib.sha256(t.encode()).digest(), min(x for x in ids if x is not None), len(ids)) for t, ids in groups.items() for i in ids)
    got = exact_duplicates.exact_duplicates(docs).collect()
    assert sorted((str(r.doc_id), bytes(r.digest), r.keep_id, r.group_size) for r in got) == want
    assert exact_duplicates.exact_duplicates(docs.where("false")).count() == 0


def test_perfect_hash_gives_every_digest_its_own_slot():
    words = np.random.default_rng(1).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    slots = exact_duplicates.PerfectHash.build(words).slots(words)
    assert sorted(slots) == list(range(5000))


def test_link_keys_find_every_near_fingerprint():
    rng = np.random.default_rng(2)
    decoder = near_duplicates.GolayDecoder()
    for _ in range(300):
        one = rng.integers(0, 2**64, dtype=np.uint64)
        other = one
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            other ^= np.uint64(1) << np.uint64(bit)
        rows, keys = near_duplicates.link_keys(np.array([one, other]), decoder)
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_near_duplicate_groups_match_brute_force(spark):
    docs, rows = some_docs(spark)
    rows = [r for r in rows if r[0] is not None]
    prints = {r[0]: near_duplicates.fingerprint(r[1], 4) for r in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] > group[b]:
                    group[a], changed = group[b], True
    got = near_duplicates.near_duplicate_groups(docs.where("doc_id IS NOT NULL"), 4, 4).collect()
    assert len(got) == len(rows) and {r.doc_id: r.component_id for r in got} == group
    assert near_duplicates.near_duplicate_groups(docs.where("false"), 4, 4).count() == 0
    assert near_duplicates.near_duplicate_groups(docs, 4, 4).count() == len(rows) + 1


def test_spanning_links_join_a_dense_group():
    prints = np.arange(512, dtype=np.uint64)
    a, b = near_duplicates.links_in_order(np.zeros(512, np.int64), prints, 1)
    assert len(a) == 511 and (np.bitwise_count(a ^ b) == 1).all()


def test_benchmark_overlap_matches_brute_force(spark):
    docs, rows = some_docs(spark)
    items = [(1, " ".join(rows[0][1].split()[:20])), (2, "É 😀"), (3, rows[5][1][:60].upper()), (4, None), (5, "..."), (None, rows[0][1]), (2, rows[7][1])]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    windows = defaultdict(set)
    for item, text in items:
        words = pattern.findall((text or "").translate(lower))
        span = min(13, len(words))
        for at in range(len(words) - span + 1 if words and item else 0):
            windows[tuple(words[at : at + span])].add(str(item))
    want = []
    for row in rows:
        words, hit, found = pattern.findall((row[1] or "").translate(lower)), set(), set()
        for span in {len(w) for w in windows}:
            for at in range(len(words) - span + 1):
                if names := windows.get(tuple(words[at : at + span])):
                    hit.update(range(at, at + span))
                    found |= names
        want.append((str(row[0]), len(words), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (1_000_000, 40):  # one block, and many
        got = decontamination.benchmark_overlap(docs, benchmark, block_words=block_words).collect()
        assert sorted((str(r.doc_id), r.overlap.n_words, r.overlap.n_hit, list(r.overlap["items"])) for r in got) == sorted(want)


def test_mix_meets_targets_and_repeats(spark):
    docs, rows = some_docs(spark, n=400)
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == len(rows) and max(r.copies for r in mixed) <= 3
    sources = defaultdict(lambda: [0, 0.0])
    for r in mixed:
        sources[r.source] = [sources[r.source][0] + r["size"] * r.copies, r.target]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", next((x[1] or "") for x in rows if x[0] == r.doc_id)))
    longest = 70_000
    assert all(abs(taken - target) <= longest / 2 for taken, target in sources.values())
    assert sorted(map(str, mixing.mix(docs.repartition(5)).collect())) == sorted(map(str, mixed))
    assert mixing.mix(docs.where("false")).count() == 0


def test_chances_add_up_to_the_missing_words(spark):
    rng = random.Random(4)
    sizes = {source: [int(rng.paretovariate(0.7)) for _ in range(200)] for source in ("a", "b", None)}
    missing = {"a": 0.1 * sum(sizes["a"]), "b": 0.97 * sum(sizes["b"]), None: 0.0}
    rows = [(source, size, float(missing[source])) for source, all_sizes in sizes.items() for size in [0, *all_sizes]]
    rates = {r["source"]: r["rate"] for r in mixing.sampling_rates(spark.createDataFrame(rows, "source string, size long, missing double")).collect()}
    for source, all_sizes in sizes.items():
        assert sum(size * min(1, size * rates[source]) for size in all_sizes) == pytest.approx(missing[source])
    assert any(size * rates["b"] >= 1 for size in sizes["b"])


def test_samples_follow_the_chances(spark):
    """Over many seeds, documents are taken about as often as their chance says, and certain ones always."""
    sizes = [400, 60, 50, 40, 30, 20, 10, 10, 5, 5] * 3
    docs = spark.createDataFrame([(i, "a" if i < 30 else "b", "w " * n) for i, n in enumerate([*sizes, 2000])], "doc_id long, source string, text string").cache()
    taken, rounds = Counter(), 12
    for seed in range(rounds):
        mixed = mixing.mix(docs, weights=(1, 1.2), seed=seed).where("source = 'a'").collect()
        taken.update({r["doc_id"]: r["copies"] for r in mixed})
    missing = mixed[0]["target"] % sum(sizes)
    whole = int(mixed[0]["target"] // sum(sizes))
    order = sorted(sizes, reverse=True)
    rate = next(r for k in range(30) if (r := (missing - sum(order[:k])) / sum(n * n for n in order[k:])) * order[k] < 1)
    for i, size in enumerate(sizes):
        chance = min(1, rate * size)
        often = taken[i] / rounds - whole
        assert often == 1 if chance == 1 else abs(often - chance) < 0.4
    groups = [sum(taken[i] / rounds - whole for i, s in enumerate(sizes) if s == size) / sizes.count(size) for size in (60, 30, 5)]
    assert groups == sorted(groups, reverse=True)


def test_many_sources_are_joined_by_source(spark, monkeypatch):
    docs, _ = some_docs(spark)
    few = sorted(map(str, mixing.mix(docs).collect()))
    monkeypatch.setattr(mixing, "SMALL_TABLE", 0)
    assert sorted(map(str, mixing.mix(docs).collect())) == few


def test_source_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 890)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert got == pytest.approx({"a": 30, "b": 300, None: 670})


def test_secret_spans_match_regular_expressions(spark):
    rng = random.Random(3)
    parts = ["token", " ", "=", ":", '"', "abc", "AKIA", "ABCDEF0123456789", "0123456789abcdef", "ß", "😀", "\n", "passwd", "api_key", "SECRET"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 200))) for _ in range(200)] + [None, ""]
    assign = re.compile(secrets.ASSIGN, re.ASCII)
    want = {}
    for number, text in enumerate(texts):
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        want[number] = sorted(found)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = secrets.find_secrets(docs).collect()
    assert {r.doc_id: [(s.start, s["rank"], s.end) for s in r.secrets if s["rank"] < 3] for r in got} == want


def test_very_long_strings_are_scanned_whole(spark):
    rng = random.Random(6)
    long = "".join(rng.choices("ABCDEFGHIJKLMNOPabcdefghijklmnop0123456789+/", k=1_000_000))
    docs = spark.createDataFrame([(1, f"data {long} end"), (2, "aB1+" * 250_000), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["secrets"] if s["rank"] == 3] for r in secrets.find_secrets(docs).collect()}
    assert found == {1: [(5, 1_000_005)], 2: [], 3: []}
    assert secrets.find_secrets(docs.where("false")).collect() == []


def test_highest_entropy_matches_every_window(spark):
    rng = random.Random(7)
    runs = ["".join(rng.choices("aabbcdefgh", k=n)) for n in (3, 8, 9, 40, 200)]
    frame = spark.createDataFrame([(r,) for r in runs], "run string")
    for run, best in frame.select("run", secrets.highest_entropy(F.col("run"), "abcdefgh", window=8)).collect():
        windows = [Counter(run[i : i + 8]).values() for i in range(len(run) - 7)]
        assert best == pytest.approx(max((-sum(n / 8 * np.log2(n / 8) for n in counts) for counts in windows), default=0))


def test_entropy_finds_random_strings_only(spark):
    docs = spark.createDataFrame([("see Zk3vQ9xLr7TpW2mYb8NcHs4J now",), ("zzzzzzzzzz1zzzzzzzzzzzzzzzz",), ("ABCDEFGHIJKLMNOPQRSTUVWX123",)], "text string")
    assert [secrets.KINDS[s["rank"]] for r in secrets.find_secrets(docs).collect() for s in r.secrets] == ["entropy"]


@pytest.mark.parametrize("alphabet", ["ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz0123456789"])
def test_entropy_finds_random_keys_of_one_case(spark, alphabet):
    rng = random.Random(6)
    keys = ["".join(rng.choices(alphabet, k=31)) + "7" for _ in range(300)]  # made up for the test
    found = secrets.find_secrets(spark.createDataFrame([(f"key {key}.",) for key in keys], "text string")).collect()
    assert sum([(s.start, s.end) for s in r.secrets if s["rank"] == 3] == [(4, 36)] for r in found) >= 297


def test_archives_give_back_every_page(spark):
    big = "<p>é\r\n\r\n</p>" * 200
    rows = [(1, "http://a", big), (5, None, big), (3, "x\r\ny", big), (4, "u", None), (6, "u", "small"), (7, "u", "small"), (8, "u", "WARC/1.1\r\nContent-Length: 5\r\n\r\n")]
    archives = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_records(archives).collect()}
    assert got == {
        i: (len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), "revisit" if i in (1, 3) else "response", 5 if i in (1, 3) else None)
        for i, _, h in rows
    }


def test_escaping_is_reversible():
    rng = random.Random(4)
    for _ in range(2000):
        text = "".join(rng.choices(["\\", "[INST]", "[/INST]", "</s>", "[", "INST", "/s>", "<", "a", "]"], k=rng.randint(0, 12)))
        role = rng.choice(["user", "assistant", "", "to]ol\\"])
        assert chat.unescape(chat.escape(text)) == text
        assert chat.turns_of("".join(chat.framed(role, text)) * 2) == [(role, text)] * 2


@pytest.mark.parametrize("limit", [40, 8192])
def test_conversations_survive_packing(spark, limit):
    start = [("system", "be </s> kind"), ("user", "hi [INST]")]
    talks = {1: start + [("assistant", "yes\\")], 2: start + [("assistant", "no"), ("user", "")], 3: start, 4: start, 5: [("assistant", "é 😀" * 50)], 6: [("", "")]}
    rows = [(c, n, role or None, text or None) for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    ranks = chat.vocabulary()
    packed = chat.pack(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), ranks, limit)
    got = {r.conv_id: r for r in chat.conversations_in(packed, ranks).collect()}
    for c, turns in talks.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[c].n_turns, got[c].loss_chars) == (len(turns), len(learned))
        assert got[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    if limit > 1000:
        assert sum(len(r.input_ids) for r in packed.collect()) < sum(r.formatted_chars for r in got.values())


def test_very_long_turns_survive_packing(spark):
    ranks = chat.vocabulary()
    turns = [(1, 0, "user", " " * 1_000_000), (1, 1, "assistant", "x" * 200_000 + "\n" * 70_000), (2, 0, "user", "é" * 65_537)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"]) for r in chat.conversations_in(chat.pack(table, ranks), ranks).collect()}
    said = {c: "".join(f"{role}\n{text}\n" for conv, _, role, text in turns if conv == c) for c in (1, 2)}
    assert got == {c: (2 - (c == 2), hashlib.sha256(said[c].encode()).hexdigest(), 270_000 * (c == 1)) for c in (1, 2)}
    assert chat.pack(table.where("false"), ranks).collect() == []


def test_classifiers_tell_held_out_texts_apart(spark):
    rng = random.Random(5)
    common = {"en": ["the", "and", "house", "with"], "de": ["der", "und", "haus", "mit"]}
    rows = []
    for i in range(400):
        lang, toxic, good = rng.choice(["en", "de"]), int(i % 3 == 0), int(i % 4 != 0)
        words = rng.choices(common[lang], k=60) + ["".join(rng.choices("abcdeiou", k=5)) for _ in range(20)]
        words += rng.choices(["vilewretch", "foulbrute"], k=4) * toxic
        rng.shuffle(words)
        rows.append((i, (" " if good else "### ").join(words), lang, toxic, good))
    rows.append((400, None, None, None, None))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")
    known, new = table.where("doc_id % 5 <> 0"), table.where("doc_id % 5 = 0")
    named = language.identify(new, language.fit(known)).collect()
    assert all(r.lang_pred == (r.lang or "und") for r in named)
    insults = toxicity.score(new, toxicity.fit(known, known)).where("text IS NOT NULL").collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in insults]) > 0.9
    clean = quality.score(new, quality.fit(known, known)).where("text IS NOT NULL").collect()
    assert np.mean([(r.quality_score >= 0.5) == bool(r.quality) for r in clean]) > 0.95
    nothing = table.where("false")
    assert {r.lang_pred for r in language.identify(new, language.fit(nothing)).collect()} == {"und"}
    assert toxicity.score(new, toxicity.fit(nothing, nothing)).where("toxicity BETWEEN 0 AND 1").count() == new.count()
    assert quality.score(new, quality.fit(nothing, nothing)).where("quality_score BETWEEN 0 AND 1").count() == new.count()


def test_toxic_words_are_learned_by_their_stems():
    ordinary = Counter({b"house": 500, b"vile": 40, b"with": 460})
    toxic = Counter({b"house": 60, b"vilewretch": 9, b"vilewretches": 8, b"vilewretched": 7, b"brute": 12, b"rare": 1})
    stems = toxicity.typical_stems([ordinary, toxic], [1000, 97], ratio=20, least=6)
    assert stems == [b"brute ", b"vilewretch"]
    assert toxicity.typical_stems([ordinary, Counter()], [1000, 1], ratio=20, least=6) == []


def test_pipeline_stages_keep_clashing_columns(spark, tmp_path):
    import corpus_pipeline

    docs, rows = some_docs(spark)
    spark.createDataFrame([(1, rows[0][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = docs.withColumn("copies", F.lit(9)).withColumn("lang_pred", F.lit("given"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and {r.lang_pred for r in kept.collect()} == {"given"}
    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert mixed.columns == [*docs.columns, "copy"] and {r.copies for r in mixed.collect()} == {9}


def test_pipeline_keeps_texts_when_no_language_is_known(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "some words", None), (2, "ж", None), (3, None, None), (4, "12 !", None)], "doc_id long, text string, lang string")
    assert {tuple(r) for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {(1, "some words", None), (2, "ж", None)}


def test_pipeline_keeps_repeated_rows_once(spark):
    import corpus_pipeline

    rows = [(i, f"text {i} of its own", "a") for i in range(20)]
    docs = spark.createDataFrame(rows * 3 + [(3, "text 1 of its own", "a"), (7, "another text", "a")], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == sorted([*rows, (7, "another text", "a")])
    mixed = corpus_pipeline.mix_sources(spark, docs, "").groupBy("doc_id", "text", "copy").count()
    assert {r["count"] for r in mixed.where("text <> 'another text'").collect()} <= {1, 3}


def test_large_ids_stay_exact_beside_a_missing_one(spark):
    large = 2**60 + 1
    rows = [(large + 2 * i, f"text {i} {'abcdefghij'[i % 10] * 5} of its own") for i in range(40)] + [(None, "no id"), (None, "text 1 bbbbb of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    exact = exact_duplicates.exact_duplicates(docs, shard_rows=1).where("doc_id IS NOT NULL").collect()
    assert len(exact) == 40 and all(r.keep_id == r.doc_id for r in exact)
    digests = docs.select("doc_id", exact_duplicates.text_digest().alias("digest"))
    one_shard = exact_duplicates.text_groups(digests.where("doc_id IS NOT NULL"), digests.where("doc_id IS NULL"), 1).collect()
    assert {r.keep_id for r in one_shard} == {r[0] for r in rows} and sum(r.group_size for r in one_shard) == 42
    near = near_duplicates.near_duplicate_groups(docs, 4, 4).collect()
    assert {r.doc_id for r in near} == {r[0] for r in rows}


def test_a_near_copy_takes_no_other_document_with_it(spark):
    """One doc_id stands for two documents, of which one nearly repeats another document."""
    import corpus_pipeline

    rng = random.Random(8)
    one, other = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(400)) for _ in range(2))
    docs = spark.createDataFrame([(3, one), (7, one + " end"), (7, other), (None, other + " end")], "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == sorted([(3, one), (7, other), (0, other + " end")])


def test_mix_keeps_a_given_copy_column(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "a b c", "s", "mine")], "doc_id long, text string, source string, copy string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == ["doc_id", "text", "source", "copy as given", "copy"]
    assert {tuple(r)[:4] for r in mixed.collect()} == {(1, "a b c", "s", "mine")}


def test_whole_pipeline(spark, tmp_path):
    """A clean text stays; a text without letters, copies, a near copy and a benchmark passage go."""
    import corpus_pipeline

    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(300)) for _ in range(6)]
    rows = [(i, text, "en", "s") for i, text in enumerate(texts)]
    rows += [(10, texts[0] + " ", "en", "s"), (11, texts[1] + " more", None, "s"), (12, "123 456", "en", "s"), (13, None, None, None), (1, texts[1], "en", "s")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", " ".join(texts[5].split()[20:60]))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"]: r["copy"] for r in kept.collect()} == dict.fromkeys(range(5), 1)
    assert kept.columns == ["doc_id", "text", "lang", "source", "copy"]


def test_numerals_are_no_letters():
    assert [language.lettered(t) for t in (None, "", "²½①", "12 _-", "²x", "語", "ª")] == [False, False, False, False, True, True, True]


@pytest.mark.parametrize("most", [1, 1000, 1 << 22])
def test_archives_inflate_in_short_pieces(most):
    """Members that shrink a thousandfold, an empty one, and one that fills its last piece exactly."""
    contents = [b"a" * 30_000, b"", b"bc" * 500, b"end"]
    file = io.BytesIO(b"".join(map(gzip.compress, contents)))
    pieces = list(warc._inflated(file, most))
    assert b"".join(pieces) == b"".join(contents) and max(map(len, pieces)) <= most
    tail = io.BytesIO(gzip.compress(b"x" * 5000))
    assert b"".join(warc._inflated(tail, most)) == b"x" * 5000
