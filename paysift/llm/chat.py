"""Conversations as training sequences in which shared beginnings occur once.

Conversations that start with the same turns form a prefix tree. Its turns are
written depth-first, each once, so a token's position is no longer its place in
the sequence: every token carries the position that it has in its conversation,
and every turn lists the intervals of the sequence that it may attend to, which
are its ancestors' and its own. Loss counts on the text of assistant turns.

A tree may be larger than a sequence, and one first turn may start most
conversations. Conversations are therefore sorted by their turns and packed in
that order by many tasks; where a new sequence begins inside a tree, it repeats
the turns that lead there.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's text is split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTROL = re.compile(r"\[(?=INST|/INST\])|<(?=/s>)")
TURN = re.compile(r"\[INST(?::((?:[^\\\]]|\\.)*))?\](.*?)\[/INST\]|(.*?)</s>", re.DOTALL)
SEQUENCE = (
    "input_ids array<int>, position_ids array<int>, loss_mask array<boolean>, attend_from array<int>, attend_to array<int>,"
    " turn_intervals array<int>, conv_ids array<long>, last_turns array<int>"
)


def escape(text: str) -> str:
    """Doubles backslashes and puts one into each control string, so that none is left."""
    return CONTROL.sub(lambda found: found[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def framed(role: str, text: str) -> tuple[str, str, str]:
    """A turn as opening, escaped text and closing."""
    if role == "assistant":
        return "", escape(text), "</s>"
    name = "" if role == "user" else ":" + role.replace("\\", "\\\\").replace("]", "\\]")
    return f"[INST{name}]", escape(text), "[/INST]"


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    found = []
    for turn in TURN.finditer(formatted):
        if turn[3] is not None:
            found.append(("assistant", unescape(turn[3])))
        else:
            found.append(("user" if turn[1] is None else re.sub(r"\\(.)", r"\1", turn[1], flags=re.DOTALL), unescape(turn[2])))
    return found


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def encode(ranks: bytes, text: str, most: int = 1 << 16) -> list[int]:
    """Tokens of a text, which is split every `most` characters: the tokenizer fails on very long runs of white space."""
    of_part = _encoding(ranks).encode_ordinary
    return [token for at in range(0, len(text), most) for token in of_part(text[at : at + most])]


def vocabulary(path: str | None = None) -> bytes:
    """A rank file's contents; by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class TreePacker:
    """Packs conversations, given in order of their turns, into sequences of about `limit` tokens."""

    def __init__(self, encode, limit: int, most_conversations: int = 10_000):
        self._encode, self._limit, self._most = encode, limit, most_conversations
        self._clear()

    def _clear(self) -> None:
        self._ids, self._positions, self._loss = [], [], []
        self._intervals, self._bounds = [], [0]  # of all turns, and where each turn's begin
        self._path: list[tuple] = []  # (role, text), turn number, intervals, next position
        self._conversations: list[tuple[int | None, int]] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> Iterator[dict]:
        """Takes a conversation in; yields the sequence before it if that is full."""
        shared = 0
        while shared < min(len(turns), len(self._path)) and self._path[shared][0] == turns[shared]:
            shared += 1
        parts = [[self._encode(part) for part in framed(*turn)] for turn in turns[shared:]]
        size = sum(len(part) for turn in parts for part in turn)
        if self._conversations and (len(self._ids) + size > self._limit or len(self._conversations) >= self._most):
            yield from self.finish()
            parts = [[self._encode(part) for part in framed(*turn)] for turn in turns[:shared]] + parts
            shared = 0
        del self._path[shared:]
        for turn, pieces in zip(turns[shared:], parts):
            self._append(turn, pieces)
        self._conversations.append((conv_id, self._path[-1][1]))

    def _append(self, turn: tuple[str, str], pieces: list[list[int]]) -> None:
        start, position = len(self._ids), self._path[-1][3] if self._path else 0
        for number, piece in enumerate(pieces):
            self._ids += piece
            self._loss += [turn[0] == "assistant" and number == 1] * len(piece)
        end = len(self._ids)
        self._positions += range(position, position + end - start)
        intervals = list(self._path[-1][2]) if self._path else []
        if intervals and intervals[-1][1] == start:
            start = intervals.pop()[0]
        intervals.append((start, end))
        self._path.append((turn, len(self._bounds) - 1, intervals, self._positions[-1] + 1))
        self._intervals += intervals
        self._bounds.append(len(self._intervals))

    def finish(self) -> Iterator[dict]:
        """Yields the current sequence, if any, and starts a new one."""
        if self._conversations:
            yield {
                "input_ids": self._ids, "position_ids": self._positions, "loss_mask": self._loss,
                "attend_from": [a for a, _ in self._intervals], "attend_to": [b for _, b in self._intervals],
                "turn_intervals": self._bounds,
                "conv_ids": [c for c, _ in self._conversations], "last_turns": [n for _, n in self._conversations],
            }
        self._clear()


def pack(turns: DataFrame, ranks: bytes, limit: int = 8192) -> DataFrame:
    """Sequences (see SEQUENCE) from `turns(conv_id, turn, role, text)`.

    The turn numbered n may attend to the intervals from turn_intervals[n] up to
    turn_intervals[n + 1]; last_turns names each conversation's last turn. Rows
    of a conversation go by turn, then role and text; null roles and texts are
    empty. A conversation longer than `limit` tokens gets a sequence of its own.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    marks = F.transform("turns", lambda t: F.lpad(F.hex(F.xxhash64(t["role"], t["text"])), 16, "0"))
    keyed = whole.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"), F.array_join(marks, "").alias("path"))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = TreePacker(partial(encode, ranks), limit)
        for batch in batches:
            for conv_id, roles, texts in zip(batch["conv_id"], batch["roles"], batch["texts"]):
                yield from map(_frame, packer.add(None if pd.isna(conv_id) else int(conv_id), list(zip(roles, texts))))
        yield from map(_frame, packer.finish())

    # Equal conversations may be many, so conv_id helps to spread them.
    ordered = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.mapInPandas(fill, SEQUENCE)


def _frame(sequence: dict) -> pd.DataFrame:
    return pd.DataFrame({name: [values] for name, values in sequence.items()})


def conversations_in(sequences: DataFrame, ranks: bytes) -> DataFrame:
    """Reads conversations back from packed sequences: one row each, from the tokens that its last turn attends to.

    Gives conv_id, n_turns, turns_sha256 (role and text of each turn, each with a
    line feed), loss_chars and loss_sha256 (all text that counts for the loss) and formatted_chars.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = _encoding(ranks).decode_bytes
        for batch in batches:
            for row in batch.itertuples():
                known: dict[int, tuple] = {}
                for last in set(row.last_turns):
                    part = slice(row.turn_intervals[last], row.turn_intervals[last + 1])
                    at = np.concatenate([np.arange(a, b) for a, b in zip(row.attend_from[part], row.attend_to[part])])
                    ids, loss = np.asarray(row.input_ids)[at], np.asarray(row.loss_mask, dtype=bool)[at]
                    formatted = decode(ids.tolist()).decode("utf-8")
                    learned = unescape(decode(ids[loss].tolist()).decode("utf-8"))
                    turns = turns_of(formatted)
                    spoken = "".join(f"{role}\n{text}\n" for role, text in turns)
                    known[last] = len(turns), _sha256(spoken), len(learned), _sha256(learned), len(formatted)
                rows = [(conv_id, *known[last]) for conv_id, last in zip(row.conv_ids, row.last_turns)]
                yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return sequences.mapInPandas(read, schema)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()
