"""Matching misspelt employer names, against comparing every pair.  All names are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from returnflow.plans.employer_names import _remainders, employer_name_resolution, near_names


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_pairs_within_the_distance_are_found(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("ABé ") for _ in range(n))
    known = sorted({text(rng.randrange(0, 12)) for _ in range(120)})
    names = sorted({text(rng.randrange(0, 12)) for _ in range(120)})
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "name string")
    for most in (0, 1, 2):
        got = {tuple(r) for r in near_names(frame(names), frame(known), most).collect()}
        assert got == {(a, b, d) for a in names for b in known if (d := _edits(a, b)) <= most}


def test_ties_stay_and_unknown_names_are_listed(spark):
    employers = spark.createDataFrame(
        [("E1", "Noordmark BV"), ("E2", "Zuidmark BV"), ("E3", "noordmark bv "), ("E4", None)], "employer_id string, employer_name string"
    )
    claims = spark.createDataFrame(
        [("C1", "Nordmark BV", None), ("C1", "Nordmark BV", None), ("C2", "Noordmark BV", "Nordmark BV"), ("C3", "NOORDMARK BV", "Elsewhere")],
        "claim_id string, employer_before string, employer_after string",
    )
    got = {tuple(r) for r in employer_name_resolution(claims, employers).collect()}
    assert got == {
        ("Nordmark BV", 2, 2, "E1", "Noordmark BV", 1), ("Nordmark BV", 2, 2, "E3", "noordmark bv ", 1),
        ("NOORDMARK BV", 1, 2, "E1", "Noordmark BV", 0), ("NOORDMARK BV", 1, 2, "E3", "noordmark bv ", 0), ("Elsewhere", 1, 0, None, None, None),
    }


def test_names_that_share_only_their_trade_do_not_meet(spark):
    pair = spark.createDataFrame([("NOORDMARK LOGISTIEK BV", "ZUIDERDAM LOGISTIEK BV"), ("NOORDMARK BV", "NORDMARKT BV")], "a string, b string")
    meet = F.arrays_overlap(_remainders(F.col("a"), 2), _remainders(F.col("b"), 2))
    assert [r[0] for r in pair.select(meet).collect()] == [False, True]
