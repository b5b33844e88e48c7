"""Texts reordered for fill-in-the-middle training: against a plain version, and back."""

from __future__ import annotations

import hashlib
import re

import pytest

from paysift.llm import fill_in_middle as middles

# Made up for the test: odd line ends, markers inside a text, one long line, and a repeated row.
TEXTS = [
    (1, "a\nb\nc\nd\n"), (2, "one line"), (3, ""), (4, None), (5, "\n\n\n"), (6, "has <S> inside\nsecond\n"), (7, "é" * 500 + "\n" + "語\r\n" * 90),
    (None, "no id\nbut text"), (8, "x\ny"), (8, "x\ny"), (9, "<\nP>\nS>"), (-3, "minus\nsign\n퟿\n"),
] + [(n, "".join(f"line {i}\n" for i in range(n))) for n in range(20, 40)]


def _expected(doc_id, text, percent, spm):
    """(lines, form, prefix_chars, middle_chars, output), written from the description of the format."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    key = f"7:{'' if doc_id is None else doc_id}".encode()
    h = [int(hashlib.sha256(key).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < spm:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("piece_chars", [1 << 16, 10])
@pytest.mark.parametrize("percent,spm", [(100, 50), (40, 0)])
def test_output_and_way_back(spark, piece_chars, percent, spm):
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in TEXTS], "doc_id long, text string, form string").repartition(3).checkpoint()
    pieces = middles.rearranged(docs, changed_percent=percent, spm_percent=spm, piece_chars=piece_chars)
    want = sorted(((i, *_expected(i, t, percent, spm)) for i, t in TEXTS), key=repr)
    assert sorted(map(tuple, middles.texts(pieces).collect()), key=repr) == want

    def digest(text):
        return hashlib.sha256((text or "").encode()).hexdigest()

    outputs = {(i, digest(t)): digest(_expected(i, t, percent, spm)[-1]) for i, t in TEXTS}
    trip = middles.round_trip(pieces).collect()
    assert len(trip) == len(TEXTS)
    assert {(r["doc_id"], r["restored_sha256"]): r["output_sha256"] for r in trip} == outputs


def test_restoring_needs_no_second_shuffle(spark):
    pieces = middles.rearranged(spark.createDataFrame([(1, "a\nb\n")], "doc_id long, text string"))
    assert middles.restored(pieces).toDebugString().decode().count("ShuffledRDD") == 1


def test_pieces_stay_short(spark):
    docs = spark.createDataFrame([(1, "word " * 50_000), (2, "short line\n" * 20_000)], "doc_id long, text string")
    sizes = middles.rearranged(docs, piece_chars=1000).filter(lambda item: item[0][1] != middles.HEAD).map(lambda item: len(item[1])).collect()
    assert max(sizes) <= 1000 + len(middles.PREFIX) and sum(sizes) >= 470_000


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert middles.round_trip(middles.rearranged(empty)).collect() == []
