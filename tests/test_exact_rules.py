"""Rules that hold exactly: constant metrics, remainders, conflicting indicators, the run a check is about."""

import math

import pytest

from panelkit.functions.numbers import floor_mod
from panelkit.operators import normalize
from panelkit.sources.tables import read_table


@pytest.mark.parametrize("a, b", [(1e20, -3.0), (7.0, -3.0), (-7.0, 3.0), (6.0, -3.0), (5.5, 2.0)])
def test_remainder_takes_the_sign_of_the_divisor(spark, a, b):
    got = spark.createDataFrame([(a, b)], "a double, b double").select(floor_mod("a", "b")).first()[0]
    rest = math.fmod(a, b)
    assert got == (rest + b if rest and (rest < 0) != (b < 0) else rest)


def test_indicator_rows_that_differ_anywhere_are_a_conflict(spark):
    rows = spark.createDataFrame([(2, "AA.B", "one note"), (2, "AA.B", "another note"), (2, "CC.D", "same"), (2, "CC.D", "same")],
                                 "source_id int, indicator_code string, source_note string")
    assert [r.indicator_code for r in normalize.indicator_key_conflicts(rows).collect()] == ["AA.B"]
