"""Reorders documents for fill-in-the-middle training, and restores them.

A text is a sequence of lines. Two cuts between lines, drawn from a hash of the
document's id, give a prefix, a middle and a suffix, which are written with a
marker before each part: prefix, suffix, middle ("psm") or suffix, prefix,
middle ("spm"). A model trained on such texts learns to fill gaps.

Texts are never moved whole. Each one is emitted as pieces, runs of lines of
bounded length, under the key (row, place in the output); Spark's
`repartitionAndSortWithinPartitions` brings the pieces of a row together in
order, and whatever reads them holds one piece at a time. To restore the
originals the parts are found again by their markers and the same partitions are
sorted by place in the original, which needs no second shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What opens the prefix, the suffix and the middle. Texts that hold one of these stay as they are.
MARKERS = ("<P>", "<S>", "<M>")
PREFIX, SUFFIX, MIDDLE = MARKERS
#: Order of the parts by form; the parts of an original are in the order prefix, middle, suffix.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
ORIGINAL = (PREFIX, MIDDLE, SUFFIX)
#: Text that one partition holds on average.
PARTITION_BYTES = 1 << 25
#: The place of a row's description, ahead of its pieces.
HEAD = (-1, 0)


class Head(NamedTuple):
    """What is known of a row besides its text; the lengths are None for plain texts."""

    doc_id: int | None
    lines: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: str | None = None


def line_ends(text: str) -> list[int]:
    """Offsets behind each line; a line holds its line feed, and the last one may lack it."""
    ends, at = [], text.find("\n")
    while at >= 0:
        ends.append(at + 1)
        at = text.find("\n", at + 1)
    if text and not text.endswith("\n"):
        ends.append(len(text))
    return ends


def plan(doc_id: int | None, text: str, seed: int, changed_percent: int, spm_percent: int) -> tuple[Head, list[tuple[str, str]]]:
    """The description of a document and its parts as (marker, text), in order of output."""
    ends = line_ends(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
    if not text or any(marker in text for marker in MARKERS) or draws[2] % 100 >= changed_percent:
        return Head(doc_id, len(ends), "plain", None, None), [("", text)]
    first, second = (([0] + ends)[cut] for cut in sorted(draw % (len(ends) + 1) for draw in draws[:2]))
    parts = {PREFIX: text[:first], MIDDLE: text[first:second], SUFFIX: text[second:]}
    form = "spm" if draws[3] % 100 < spm_percent else "psm"
    return Head(doc_id, len(ends), form, first, second - first), [(marker, parts[marker]) for marker in FORMS[form]]


def cut_text(text: str, most: int) -> Iterator[str]:
    """`text` in pieces of up to `most` characters, cut behind a line where there is one."""
    at = 0
    while len(text) - at > most:
        end = text.rfind("\n", at, at + most) + 1 or at + most
        yield text[at:end]
        at = end
    yield text[at:]


def _row_number(key: tuple) -> int:
    return key[0]


def _sorted(pieces: RDD, partitions: int) -> RDD:
    # With the same count and function as before, Spark keeps the partitions and only sorts.
    return pieces.repartitionAndSortWithinPartitions(partitions, _row_number)


def rearranged(
    docs: DataFrame, seed: int = 7, changed_percent: int = 100, spm_percent: int = 50, piece_chars: int = 1 << 16
) -> RDD:
    """((row, place), piece) of every row of `docs(doc_id, text)`, in order of output.

    Joined in this order, the pieces of a row are its output text; its first
    item is a `Head` instead. `changed_percent` of the texts are rearranged, and
    `spm_percent` of those begin with the suffix. Null texts are empty. Repeated
    rows come back as often as they occur; other columns are ignored. Rows are
    numbered in the order in which `docs` is read, so it must be a table or a
    checkpoint, which give the same order when a task is run again.
    """

    def emit(part: int, rows: Iterable) -> Iterator[tuple]:
        for number, (doc_id, text) in enumerate(rows):
            row = part << 40 | number
            head, parts = plan(doc_id, text or "", seed, changed_percent, spm_percent)
            yield (row, HEAD), head
            for order, (marker, content) in enumerate(parts):
                for at, piece in enumerate(cut_text(content, piece_chars)):
                    yield (row, (order, at)), piece if at else marker + piece

    # Texts are sorted in Python workers, so partitions follow their volume and not that of compressed files.
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = docs.select("doc_id", "text").rdd
    return _sorted(texts.mapPartitionsWithIndex(emit), max(texts.getNumPartitions(), volume // PARTITION_BYTES + 1))


def _by_row(pieces: Iterable[tuple]) -> Iterator[tuple[int, Head, Iterator[tuple]]]:
    """(row, description, pieces) for each row of a sorted partition."""
    for row, items in groupby(pieces, key=lambda item: item[0][0]):
        yield row, next(items)[1], items


def restored(pieces: RDD) -> RDD:
    """((row, place), piece) in order of the originals, found from `rearranged` output and its forms alone.

    The description of each row gains the SHA-256 of its output text, which is
    taken while the pieces pass by.
    """

    def place(items: Iterable[tuple]) -> Iterator[tuple]:
        for row, head, texts in _by_row(items):
            digest, order, at = hashlib.sha256(), 0, 0
            for _, piece in texts:
                digest.update(piece.encode())
                marker = piece[: len(PREFIX)]
                if head.form != "plain" and marker in MARKERS:
                    order, at, piece = ORIGINAL.index(marker), 0, piece[len(marker) :]
                yield (row, (order, at)), piece
                at += 1
            yield (row, HEAD), head._replace(output=digest.hexdigest())

    return _sorted(pieces.mapPartitions(place, preservesPartitioning=True), pieces.getNumPartitions())


def _frame(pieces: RDD, read: Callable[[Iterator[str]], str], name: str) -> DataFrame:
    """One row per document: its description and what `read` makes of its pieces, as column `name`."""
    def rows(items: Iterable[tuple]) -> Iterator[tuple]:
        for _, head, texts in _by_row(items):
            yield (*head, read(piece for _, piece in texts))

    schema = f"doc_id long, lines long, form string, prefix_chars long, middle_chars long, output_sha256 string, {name} string"
    return SparkSession.active().createDataFrame(pieces.mapPartitions(rows), schema, verifySchema=False)


def texts(pieces: RDD) -> DataFrame:
    """(doc_id, lines, form, prefix_chars, middle_chars, text): the whole text of every row, one in memory at a time."""
    return _frame(pieces, "".join, "text").drop("output_sha256")


def _sha256(pieces: Iterable[str]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece.encode())
    return digest.hexdigest()


def round_trip(pieces: RDD) -> DataFrame:
    """Digests of every row's output text and of the text restored from it: output_sha256 and restored_sha256."""
    return _frame(restored(pieces), _sha256, "restored_sha256")
