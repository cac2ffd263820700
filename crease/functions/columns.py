"""Column expressions shared by the jobs.

Every function here returns a Spark ``Column`` built from built-in
expressions, so it runs inside whole-stage code generation with no Python in
the executors.  The expressions hold in both ANSI and non-ANSI sessions: they
use ``try_cast``, ``get`` and ``try_divide`` wherever bad input must give
NULL rather than an error.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# Seasons are numbered from the league's first year.
FIRST_YEAR = 2008
LAST_YEAR = 2022

# Markers written into text columns for fixtures without a played match.
ABANDONED = "match_abandoned"
NO_RESULT = "no_result"
NO_DATA = "no_data"
NOT_AVAILABLE = "N/A"

# Dismissal kinds credited to the bowler.
BOWLER_WICKET_KINDS = ("caught", "bowled", "lbw", "stumped", "caught and bowled", "hit wicket")


def season_from_dates(dates: Column, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> Column:
    """Season number (1 for ``first_year``) from the year of the first listed date; NULL outside the range."""
    first_date = F.get(dates, 0)
    year = F.substring(first_date, 1, 4).try_cast("int")
    return F.when(year.between(first_year, last_year), year - (first_year - 1)).cast("int")


def listed(arr: Column, index: int) -> Column:
    """The ``index``-th element (0-based) of an array, NULL when absent."""
    return F.get(arr, index)


def short_venue(venue: Column) -> Column:
    """Shorten a raw venue name by the project's first-fitting rule.

    With a comma: the text before the first comma.  Else ending in
    ``Stadium``: unchanged.  Else containing ``Stadium``: cut just after the
    first ``Stadium``.  Else: `` Stadium`` appended.  The rule is not
    idempotent and is applied once.
    """
    word = "Stadium"
    at = F.instr(venue, word)
    return (
        F.when(venue.contains(","), F.substring_index(venue, ",", 1))
        .when(venue.endswith(word), venue)
        .when(at > 0, F.substring(venue, F.lit(1), at + F.lit(len(word) - 1)))
        .otherwise(F.concat(venue, F.lit(" " + word)))
    )


def _rewrite(text: Column, rule: Column) -> Column:
    literal = F.replace(F.replace(rule["replacement"], F.lit("\\"), F.lit("\\\\")), F.lit("$"), F.lit("\\$"))
    return F.regexp_replace(text, rule["pattern"], literal)


def apply_rewrites(value: Column, rules: Column) -> Column:
    """Apply ordered, unanchored regular-expression rewrites to ``value``.

    ``rules`` is an array of (pattern, replacement) entries.  Each replaces
    every match of its pattern by the literal replacement; later rules see the
    output of earlier ones.  NULL stays NULL, and no rules change nothing.
    """
    return F.coalesce(F.aggregate(rules, value, _rewrite), value)


def altering_rules(value: Column, rules: Column) -> Column:
    """``rule_order`` of each rule that alters the text when ``apply_rewrites`` comes to it."""

    def step(state: Column, rule: Column) -> Column:
        text = _rewrite(state["text"], rule)
        used = F.when(text.eqNullSafe(state["text"]), state["used"]).otherwise(F.array_append(state["used"], rule["rule_order"]))
        return F.struct(text.alias("text"), used.alias("used"))

    start = F.struct(value.alias("text"), F.array().cast("array<int>").alias("used"))
    return F.coalesce(F.aggregate(rules, start, step, lambda state: state["used"]), F.array().cast("array<int>"))


def tie_code(tie: Column) -> Column:
    """1 for a tie, -1 for an abandoned fixture, else 0."""
    return F.when(tie == "tie", 1).when(tie == "-1", -1).otherwise(0).cast("int")


def overs_text(n: Column) -> Column:
    """Overs bowled as printed by the project's overs report.

    Below 24 deliveries: ``<n div 6>.<n mod 6>``.  From 24 up: the half-up
    rounded value of n / 6 followed by ``.0`` (so 26 prints ``4.0``).
    """
    small = F.concat((n / 6).cast("long").cast("string"), F.lit("."), (n % 6).cast("string"))
    large = F.concat(F.round(n / F.lit(6.0), 0).cast("long").cast("string"), F.lit(".0"))
    return F.when(n < 24, small).otherwise(large)


def two_places(x: Column) -> Column:
    """Text with exactly two decimals and comma thousands separators."""
    return F.format_number(x, 2)


def ordered_pair(a: Column, b: Column) -> tuple[Column, Column]:
    """The two values in code-point order (Spark compares strings by UTF-8 bytes)."""
    return F.least(a, b), F.greatest(a, b)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
