"""Finds credentials in text: known patterns, and strings that look random.

Patterns catch assigned passwords and keys, cloud access ids and long hex
strings. Further candidates are long runs of one character class. Each run goes
to the smallest class that holds it, since random strings of fewer characters
reach less entropy. A window slides over each run, its character counts are
updated by the one that enters and the one that leaves, and the run is reported
if the window's Shannon entropy ever reaches the class's threshold, unless an
allow-list pattern explains it.

Everything is a column expression. Positions count code points, from 0, with
the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: Character classes: alphabet, pattern of candidates, and entropy in bits that a window must reach.
#: Of random 20-character strings of one case and digits, 99 in 100 reach 3.3 bits, also if only 32 characters are in use.
CLASSES = (
    ("0123456789abcdefABCDEF", r"(?<![0-9A-Za-z+/_])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{20,}(?![0-9A-Za-z+/_])", 3.2),
    (
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        r"(?<![0-9A-Za-z+/_])(?=[A-Z]*[0-9])(?=[0-9A-F]*[G-Z])[0-9A-Z]{20,}(?![0-9A-Za-z+/_])",
        3.3,
    ),
    (
        "abcdefghijklmnopqrstuvwxyz0123456789",
        r"(?<![0-9A-Za-z+/_])(?=[a-z]*[0-9])(?=[0-9a-f]*[g-z])[0-9a-z]{20,}(?![0-9A-Za-z+/_])",
        3.3,
    ),
    (
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_",
        r"(?<![0-9A-Za-z+/_])(?=[A-Za-z+/_]*[0-9])(?=[0-9A-Fa-f]*[G-Zg-z+/_])(?=[0-9A-Z]*[a-z+/_])(?=[0-9a-z]*[A-Z+/_])[0-9A-Za-z+/_]{20,}",
        3.9,
    ),
)
#: Long strings with these parts are placeholders or sequences, not secrets.
ALLOWED = r"(?i)example|sample|placeholder|dummy|changeme|abcdefgh|01234567|12345678|(.)\1{5}"

_SPAN = "array<struct<start:long,rank:int,end:long,hit:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with `value` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running_sums(numbers: Column) -> Column:
    """Sum up to each element of an array, in blocks so that long arrays stay cheap."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda sum_, x: sum_ + x)

    def of_blocks(blocks: Column) -> Column:
        return _let(
            F.transform(blocks, total),
            lambda sums: F.flatten(F.transform(blocks, lambda block, b: _let(
                total(F.slice(sums, 1, b)),
                lambda before: F.transform(block, lambda _, i: before + total(F.slice(block, 1, i + 1))),
            ))),
        )

    width = F.ceil(F.sqrt(F.size(numbers))).cast("int")
    starts = F.sequence(F.lit(1), F.size(numbers), width)
    return of_blocks(F.transform(starts, lambda start: F.slice(numbers, start, width)))


def matches(text: Column, pattern: str, kind: str, group: int = 0) -> Column:
    """Spans of a pattern's matches from left to right, with the text of one of its groups as `hit`."""
    rank = F.lit(KINDS.index(kind))

    def spans(found: Column) -> Column:
        hits = F.arrays_zip(found["gaps"], found["hits"], found["groups"])
        steps = F.transform(
            found["gaps"], lambda gap, i: (F.length(gap) + F.when(i > 0, F.length(found["hits"][i - 1])).otherwise(0)).cast("long")
        )
        starts = _running_sums(steps)
        placed = F.zip_with(hits, starts, lambda hit, start: F.struct(
            start.alias("start"), rank.alias("rank"), (start + F.length(hit["hits"])).alias("end"), hit["groups"].alias("hit"),
        ))
        return F.slice(placed, 1, F.size(found["hits"]))

    found = F.struct(
        F.split(text, pattern, -1).alias("gaps"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("groups"),
    )
    return F.when(text.rlike(pattern), _let(found, spans)).otherwise(F.array()).cast(_SPAN)


def highest_entropy(run: Column, alphabet: str, window: int = WINDOW, enough: float = float("inf")) -> Column:
    """The highest Shannon entropy, in bits, of any `window` neighbouring characters of a string; 0 if it is shorter.

    The search ends at a window that has `enough`. Characters are looked up in an
    array, so the time grows with the length of the string.
    """

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def slide(codes: Column, state: Column, i: Column) -> Column:
        enters, leaves = F.get(codes, i - 1), F.when(i > window, F.get(codes, i - 1 - window)).otherwise(0)

        def step(moved: Column) -> Column:
            fewer = F.transform(state["counts"], lambda n, at: n - F.when(at + 1 == moved["leaves"], 1).otherwise(0))
            before = F.when(moved["leaves"] > 0, F.get(state["counts"], moved["leaves"] - 1)).otherwise(0)
            less = state["weights"] - weight(before) + weight(before - 1)
            return _let(fewer, lambda counts: _let(
                less - weight(F.get(counts, moved["enters"] - 1)) + weight(F.get(counts, moved["enters"] - 1) + 1),
                lambda weights: F.struct(
                    F.transform(counts, lambda n, at: n + F.when(at + 1 == moved["enters"], 1).otherwise(0)).alias("counts"),
                    weights.alias("weights"),
                    F.when(i >= window, F.greatest(state["best"], F.log2(F.lit(float(window))) - weights / window))
                    .otherwise(state["best"]).alias("best"),
                ),
            ))

        moved = _let(F.struct(enters.alias("enters"), leaves.alias("leaves")), step)
        return F.when(state["best"] >= enough, state).otherwise(moved)

    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("weights"), F.lit(0.0).alias("best")
    )
    places = F.transform(F.split(run, ""), lambda character: F.instr(F.lit(alphabet), character))
    return _let(places, lambda codes: F.aggregate(
        F.sequence(F.lit(1), F.length(run)), start, lambda state, i: slide(codes, state, i), lambda state: state["best"]
    ))


def _looks_random(alphabet: str, bits: float) -> Callable[[Column], Column]:
    return lambda span: ~span["hit"].rlike(ALLOWED) & (highest_entropy(span["hit"], alphabet, enough=bits) >= bits)


def find_secrets(docs: DataFrame) -> DataFrame:
    """`docs(text)` with `secrets`, an array of (start, rank, end, hit) in order of start, then kind.

    `rank` is the kind's place in KINDS. Null and empty texts have none; other
    columns stay, an existing `secrets` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(matches(text, ASSIGN, "assign", group=2), lambda span: F.length(span["hit"]) >= 6)
    random = [
        F.filter(matches(text, pattern, "entropy"), _looks_random(alphabet, bits)) for alphabet, pattern, bits in CLASSES
    ]
    return docs.withColumn(
        "secrets", F.array_sort(F.concat(assigned, matches(text, ACCESS, "access"), matches(text, HEX, "hex"), *random))
    )


def listed(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")
