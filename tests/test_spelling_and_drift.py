"""Spelling suggestions and schema drift on made-up rows."""

import datetime as dt
import random

from strata.plans.drift import schema_drift
from strata.plans.spelling import suggest_spellings


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_comparing_all_names(spark):
    rnd = random.Random(1)
    names = ["".join(rnd.choice("ABÃ ") for _ in range(rnd.randint(1, 6))).strip() for _ in range(150)] + ["ITAJAÍ", "ITAJAI", "X"]
    rows = [(rnd.choice(names), f"C{rnd.randrange(40)}") for _ in range(260)] + [("ITAJAÍ", "C1"), ("itajaí ", "c1 "), (None, "C1"), ("  ", "C2"), ("X", None)]
    owners = {}
    for name, owner in rows:
        if name and name.strip(" "):
            owners.setdefault(name.strip(" ").upper(), set()).update({owner.strip(" ").upper()} if owner else ())
    expected = {}
    for name, own in owners.items():
        if len(own) < 2:
            near = [(distance(name, k), -len(o), k) for k, o in owners.items() if len(o) >= 2 and distance(name, k) <= 2]
            expected[name] = (min(near)[2], min(near)[0]) if near else (None, None)
    found = suggest_spellings(spark.createDataFrame(rows * 2, "city string, customer string"), "city", "customer").collect()
    assert {r.city: (r.suggestion, r.edits) for r in found} == expected and len(found) == len(expected)


def test_files_in_which_a_column_changed(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    values = {  # file -> (day, values)
        "a": (1, ["1", " 2 ", None]), "b": (2, ["1", "2.5"]), "c": (3, ["", None]), "d": (4, ["2024-02-01", "01/02/2024"]),
        "f": (5, ["2024-02-31"]), "e": (5, ["-7"]), "g": (6, ["-7", "x"]),
    }
    rows = [(v, f, at(day)) for f, (day, own) in values.items() for v in own]
    found = schema_drift({"t": spark.createDataFrame(rows[::-1] + rows, "v string, source_file string, file_time timestamp")}).collect()
    assert sorted((r.source_file, r.old_type, r.new_type) for r in found) == [
        ("a", "absent", "int"), ("b", "int", "decimal"), ("c", "decimal", "absent"), ("d", "absent", "date"),
        ("e", "date", "int"), ("f", "int", "text"),
    ]
