"""Column rules checked against plain-Python statements of the same rules on generated input."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crease.functions.columns import apply_rewrites, overs_text, season_from_dates, short_venue

PIECES = ["Stadium", "Oval", "Park", ",", " ", "Ground", "é", "North", "Stadium,", "X"]


def python_short_venue(v):
    if v is None:
        return None
    if "," in v:
        return v.split(",", 1)[0]
    if v.endswith("Stadium"):
        return v
    at = v.find("Stadium")
    if at >= 0:
        return v[: at + len("Stadium")]
    return v + " Stadium"


def python_overs(n):
    if n < 24:
        return f"{n // 6}.{n % 6}"
    q, r = divmod(n, 6)
    return f"{q + (1 if 2 * r >= 6 else 0)}.0"


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), min_size=0, max_size=6).map("".join), min_size=1, max_size=150))
def test_short_venue_matches_the_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "venue string")
    got = [r[0] for r in df.select(short_venue(F.col("venue"))).collect()]
    assert got == [python_short_venue(n) for n in names]


def test_overs_text_matches_the_rule(spark):
    df = spark.range(0, 400).select(F.col("id").alias("n"))
    got = {r.n: r.t for r in df.select("n", overs_text(F.col("n")).alias("t")).collect()}
    assert got == {n: python_overs(n) for n in range(400)}


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["Alpha", "Beta", "Al", "pha", " ", "X.Y", "XzY"]), max_size=5).map("".join),
                min_size=1, max_size=100))
def test_ordered_rewrites_match_python(spark, values):
    # made-up rules: the second rewrites the first one's output, and "." matches any character
    rules = [("Alpha", "Beta"), ("Beta Beta", "Gamma"), ("X.Y", "W")]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(apply_rewrites(F.col("v"), rules_column(rules))).collect()]
    expected = []
    for v in values:
        for pattern, replacement in rules:
            v = re.sub(pattern, replacement, v)
        expected.append(v)
    assert got == expected


def rules_column(rules):
    return F.array(*(F.struct(F.lit(p).alias("pattern"), F.lit(r).alias("replacement")) for p, r in rules))


def test_replacement_text_is_literal(spark):
    df = spark.createDataFrame([("A team",)], "v string")
    got = df.select(apply_rewrites(F.col("v"), rules_column([("team", "$1 \\side")]))).first()[0]
    assert got == "A $1 \\side"


@given(st.lists(st.one_of(st.none(), st.from_regex(r"(19|20|21)[0-9][0-9]-0[1-9]-[0-2][0-9]", fullmatch=True)), max_size=3))
@settings(max_examples=25, deadline=None)
def test_season_from_first_date(spark, dates):
    df = spark.createDataFrame([(dates,)], "dates array<string>")
    got = df.select(season_from_dates(F.col("dates"))).first()[0]
    first = dates[0] if dates else None
    year = int(first[:4]) if first else None
    assert got == (year - 2007 if year is not None and 2008 <= year <= 2022 else None)
