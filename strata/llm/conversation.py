"""Repair of chat transcripts by weighted CYK parsing.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn.  Every row may be kept, given another role or deleted, and
empty turns may be inserted anywhere; the repair is the cheapest row of edits
that gives a sound conversation.

The repair grammar is in Chomsky normal form.  Its nonterminals say from which
state of the pattern to which a span of rows leads, so ``(p, q) -> (p, r) (r, q)``
are all its rules and insertions are the cells of an empty span.  As every way to
split a span gives the same minimum, each span is put together at its middle only,
from short to long: the work grows with the rows and not with their cube.

Only a few bytes of each row reach the task that parses a conversation, never its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import whole_groups

RELABEL, INSERT, DELETE, UNFINISHED = 3, 3, 4, 3
BLANKS = " \t\n\v\f\r"

#: States: nothing yet, after the system turn, after a user turn, after a whole pair.
START, OPENED, ASKED, ANSWERED = range(4)
STEPS = {
    "s": {START: OPENED},
    "u": {START: ASKED, OPENED: ASKED, ANSWERED: ASKED},
    "a": {ASKED: ANSWERED},
}
SOUND_PAIRS = {"su", "ua", "au"}

#: ``(state before, state after) -> (cost, edits)``, the cheapest and then least edits of a span.
Cell = dict[tuple[int, int], tuple[int, str]]


def _offer(cell: Cell, states: tuple[int, int], cost: int, edits: str) -> None:
    if states not in cell or (cost, edits) < cell[states]:
        cell[states] = cost, edits


def join_spans(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans taken together."""
    out: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for (s, q), (more, rest) in right.items():
            if r == s:
                _offer(out, (p, q), cost + more, edits + rest)
    return out


def _insertions() -> Cell:
    """The cell of a span without rows: turns that are inserted there."""
    one: Cell = {(p, p): (0, "") for p in range(4)}
    for role in "ua":
        for p, q in STEPS[role].items():
            _offer(one, (p, q), INSERT, "I")
    return join_spans(one, one)


EMPTY_SPAN = _insertions()


def row_cell(initial: str, faulty: bool, unfinished: bool) -> Cell:
    """The cell of one row; a ``faulty`` one can only be deleted."""
    edits: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if not faulty:
        extra = UNFINISHED * unfinished
        for p, q in STEPS.get(initial, {}).items():
            _offer(edits, (p, q), extra, "K")
        for role in "ua":
            for p, q in STEPS[role].items():
                _offer(edits, (p, q), RELABEL + extra, "R")
    return join_spans(join_spans(EMPTY_SPAN, edits), EMPTY_SPAN)


def cheapest_edits(cells: list[Cell]) -> tuple[int, str]:
    """Cost and initials (Keep, Rerole, Delete, Insert) of the cheapest repair of all rows."""
    while len(cells) > 1:
        joined = [join_spans(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = joined + cells[len(joined) * 2 :]
    whole = cells[0] if cells else EMPTY_SPAN
    return min(whole[START, q] for q in (START, ANSWERED) if (START, q) in whole)


def apply_edits(edits: str, roles: list[str], rows: list[int]) -> tuple[list[str], list[int | None]]:
    """Role and row of every turn that is left; inserted turns have no row."""
    out_roles, out_rows, state, at = [], [], START, 0
    for edit in edits:
        row = None
        if edit != "I":
            row, role = rows[at], roles[at]
            at += 1
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if state == ASKED else "user"
        state = STEPS[role[0]][state]
        out_roles.append(role)
        out_rows.append(row)
    return out_roles, out_rows


def _key():
    return F.coalesce(F.col("conv_id").cast("string"), F.lit("null")).alias("key")


def _digest():
    return F.xxhash64("role", "text").alias("digest")


def _filled(rows: DataFrame) -> DataFrame:
    return rows.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])


def plan_repairs(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``(conv_id, turn, role, text)``.

    Rows are taken by turn, nulls first, those of one turn by role and then in a
    fixed order of their texts; a null role or text counts as one space and rows with
    a null ``conv_id`` are one conversation.  Each row counts under its first fault:
    blank, repeated (same role and text seen before) or truncated (the last letter
    does not end a sentence).  Blank and repeated rows are always deleted.  ``roles``
    and ``digests`` list the turns of the repaired conversation
    (:func:`repaired_turns` gives their texts).  An empty table gives no rows; other
    columns are ignored.
    """
    text = F.rtrim(F.col("text"), F.lit(BLANKS))
    kind = F.when(text == "", F.lit(2)).when(F.right(text, F.lit(1)).isin(".", "!", "?"), F.lit(0)).otherwise(F.lit(1))
    marks = _filled(rows).select(_key(), F.col("turn").cast("long").alias("turn"), "role", _digest(), kind.alias("kind"))
    cells = {(i, f, u): row_cell(i, f, u) for i in ("s", "u", "a", "") for f in (False, True) for u in (False, True)}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            keys, turns, roles, digests, kinds = (table[c].to_pylist() for c in ("key", "turn", "role", "digest", "kind"))
            out, start = [], 0
            while start < len(keys):
                end = start
                while end < len(keys) and keys[end] == keys[start]:
                    end += 1
                out.append(_judge_one(keys[start], turns[start:end], roles[start:end], digests[start:end], kinds[start:end]))
                start = end
            yield pa.RecordBatch.from_pylist(out, schema=REPAIR_ARROW)

    def _judge_one(key, turns, roles, digests, kinds) -> dict:
        seen, parts, faults = set(), [], [0, 0, 0]
        for role, digest, kind in zip(roles, digests, kinds):
            repeated = kind != 2 and digest in seen
            seen.add(digest)
            fault = 0 if kind == 2 else 1 if repeated else 2 if kind == 1 else None
            if fault is not None:
                faults[fault] += 1
            parts.append(cells[role[:1] if role[:1] in STEPS else "", fault in (0, 1), fault == 2])
        cost, edits = cheapest_edits(parts)
        left_roles, left = apply_edits(edits, roles, digests)
        known = {t for t in turns if t is not None}
        return {
            "key": key,
            "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            "blank": faults[0],
            "duplicate": faults[1],
            "truncated": faults[2],
            "illegal": sum(a[:1] + b[:1] not in SOUND_PAIRS for a, b in zip(roles, roles[1:])),
            "cost": cost,
            "audit": edits,
            "roles": left_roles,
            "digests": left,
        }

    sorted_marks = marks.repartition("key").sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "digest")
    kept = sorted_marks.mapInArrow(judge, REPAIR_SCHEMA)
    conv_id = F.when(F.col("key") != "null", F.col("key")).cast(rows.schema["conv_id"].dataType).alias("conv_id")
    return kept.select(conv_id, *[c for c in kept.columns if c != "key"])


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPAIR_SCHEMA = "key string, " + "".join(f"{c} long, " for c in COUNTS) + "audit string, roles array<string>, digests array<long>"
REPAIR_ARROW = pa.schema(
    [("key", pa.string()), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string())]
    + [("roles", pa.list_(pa.string())), ("digests", pa.list_(pa.int64()))]
)


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)`` of every turn after the repair; inserted turns are empty."""
    texts = _filled(rows).select(_key(), _digest(), "text").groupBy("key", "digest").agg(F.first("text").alias("text"))
    turns = repairs.select("conv_id", _key(), F.posexplode(F.arrays_zip("roles", "digests")).alias("position", "row"))
    turns = turns.select("conv_id", "key", "position", F.col("row.roles").alias("role"), F.col("row.digests").alias("digest"))
    return turns.join(texts, ["key", "digest"], "left").select(
        "conv_id", "position", "role", F.coalesce("text", F.lit("")).alias("text")
    )
