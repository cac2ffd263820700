"""How much each hand-made correction still changes.

A correction that no row uses is mistyped or no longer needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import altering_rules
from crease.operators import clean
from crease.sources.tables import Corrections

_KEY = ["correction", "kind", "applies_to", "rule"]
_ANY_SEASON = 0


def _keyed(df: DataFrame, correction: str, kind: str | Column, applies_to: str | int | Column, rule: str | Column, *more: Column) -> DataFrame:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    season, rule = (F.col(c) if isinstance(c, str) else F.lit(c) for c in (applies_to, rule))
    return df.select(F.lit(correction).alias("correction"), kind.alias("kind"), season.cast("int").alias("applies_to"), rule.cast("string").alias("rule"), *more)


def correction_usage(bronze: DataFrame, silver: DataFrame, corrections: Corrections, stored: dict[str, DataFrame]) -> DataFrame:
    """One row per row of the ``stored`` correction tables: correction, season, rule and its uses.

    ``bronze`` and ``silver`` are the match tables before and after cleaning.
    Exclusions count the matches they drop, even if another drops them too;
    city and date fixes those they change; playoff numbers the unnumbered
    matches of their day; name aliases the matches in which they alter a value.
    """
    own = F.col("season").cast("int").alias("season")
    is_file = F.col("kind") == "file"
    entries = clean.consolidate_seasons(
        _keyed(
            stored["excluded_sources"], "excluded_sources", F.col("kind"), F.when(is_file, _ANY_SEASON).otherwise(F.col("season")),
            F.when(is_file, F.col("source_file")).otherwise(F.col("match_number").cast("string")), own,
        ),
        _keyed(stored["venue_city_fixes"], "venue_city_fixes", F.when(F.col("city").isNotNull(), "fills"), "season", "venue", own),
        _keyed(stored["date_fixes"], "date_fixes", F.when(F.col("to_date") != F.col("from_date"), "moves"), "season", "from_date", own),
        _keyed(stored["playoff_numbers"], "playoff_numbers", "numbers", "season", "match_date", own),
        _keyed(stored["name_aliases"], "name_aliases", F.col("target"), _ANY_SEASON, "rule_order", F.lit(None).cast("int").alias("season")),
    )

    seasoned = bronze.where("season IS NOT NULL")
    fixtures = clean.season_fixtures(bronze, corrections)
    ruled = clean.with_alias_rules(silver, corrections, "team", "city", "venue")
    altered = {
        target: F.array_distinct(F.flatten(F.array(*[altering_rules(F.col(c), F.col(f"_{target}_rules")) for c, t in clean.ALIASED_COLUMNS.items() if t == target])))
        for target in ("team", "city", "venue")
    }
    used = clean.consolidate_seasons(
        _keyed(seasoned, "excluded_sources", "file", _ANY_SEASON, "source_file"),
        _keyed(seasoned, "excluded_sources", "match", "season", "match"),
        _keyed(fixtures.where("city IS NULL"), "venue_city_fixes", "fills", "season", "venue"),
        _keyed(fixtures, "date_fixes", "moves", "season", "date"),
        _keyed(clean.exclude_files(seasoned, corrections).where("match IS NULL"), "playoff_numbers", "numbers", "season", "date"),
        *[_keyed(ruled.select(F.explode(rules).alias("altering")), "name_aliases", target, _ANY_SEASON, "altering") for target, rules in altered.items()],
    )
    uses = used.join(entries.select(_KEY).distinct(), _KEY, "left_semi").groupBy(_KEY).agg(F.count(F.lit(1)).alias("uses"))
    return entries.join(uses, _KEY, "left").select("correction", "season", "rule", F.coalesce("uses", F.lit(0)).cast("long").alias("uses"))
