"""Conversation repair against every possible repair of short made-up conversations."""

import itertools
import random
import re

import pytest

from strata.llm.conversation import apply_edits, cheapest_edits, plan_repairs, repaired_turns, row_cell

SCHEMA = "conv_id long, turn long, role string, text string, key string, digest long"  # the last two clash with working columns
GAPS = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]


def every_repair(rows):
    """Least (cost, edits) by trying all edits of all rows and all short insertions between them."""
    best = None
    choices = []
    for initial, faulty, unfinished in rows:
        own = [("D", 4, "")]
        if not faulty:
            extra = 3 * unfinished
            own += [("K", extra, initial), ("R", 3 + extra, "u"), ("R", 3 + extra, "a")]
        choices.append(own)
    for edits in itertools.product(*choices):
        for gaps in itertools.product(GAPS, repeat=len(rows) + 1):
            roles = "".join("".join(g) + e[2] for g, e in zip(gaps, edits)) + "".join(gaps[-1])
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "".join("I" * len(g) + e[0] for g, e in zip(gaps, edits)) + "I" * len(gaps[-1])
                found = sum(e[1] for e in edits) + 3 * sum(map(len, gaps)), audit
                best = min(best or found, found)
    return best


def test_cheapest_repair_equals_trying_all():
    rnd = random.Random(5)
    for n in (0, 1, 2, 3):
        for _ in range(12):
            rows = [(rnd.choice("suat"), rnd.random() < 0.2, rnd.random() < 0.3) for _ in range(n)]
            assert cheapest_edits([row_cell(*r) for r in rows]) == every_repair(rows), rows


def test_long_conversations_are_repaired_to_a_sound_pattern():
    rnd = random.Random(6)
    for n in (50, 777):
        roles = [rnd.choice(["system", "user", "assistant"]) for _ in range(n)]
        _, edits = cheapest_edits([row_cell(r[0], False, False) for r in roles])
        left, rows = apply_edits(edits, roles, list(range(n)))
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r in left))
        assert [r for r in rows if r is not None] == sorted({r for r in rows if r is not None})


@pytest.fixture(scope="module")
def conversations(spark):
    rows = [  # invented turns
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Good day!"),
        (2, 0, "system", "Be kind."), (2, 1, "user", "One"), (2, 1, "user", "One"), (2, 4, "assistant", " \t\n"),
        (3, None, None, None), (3, None, None, None),
        (4, 2, "assistant", "Yes."), (4, 1, "user", "Is it so?"), (4, 2, "assistant", "Yes."),
        (None, 0, "user", "Lost?"),
    ]
    return spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)


def test_faults_and_repairs_of_odd_rows(conversations):
    rows = {r.conv_id: r for r in plan_repairs(conversations).collect()}
    show = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert show(rows[1]) == (0, 0, 0, 0, 0, 0, "KK")
    assert show(rows[2]) == (2, 1, 1, 1, 1, 14, "KKDDI")
    assert show(rows[3]) == (0, 2, 0, 0, 1, 8, "DD")
    assert show(rows[4]) == (0, 0, 1, 0, 1, 4, "KKD")
    assert show(rows[None]) == (0, 0, 0, 0, 0, 3, "KI")


def test_repaired_turns_keep_their_texts(conversations):
    turns = repaired_turns(conversations, plan_repairs(conversations)).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.role, r.text) for r in turns] == [
        (None, "user", "Lost?"), (None, "assistant", ""),
        (1, "user", "Hello."), (1, "assistant", "Good day!"),
        (2, "system", "Be kind."), (2, "user", "One"), (2, "assistant", ""),
        (4, "user", "Is it so?"), (4, "assistant", "Yes."),
    ]


def test_an_empty_table(conversations):
    empty = conversations.limit(0)
    assert plan_repairs(empty).count() == 0
    assert repaired_turns(empty, plan_repairs(empty)).count() == 0
