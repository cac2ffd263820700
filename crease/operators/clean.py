"""Silver layer: bronze tables cleaned with the correction tables.

Corrections are data, not code: exclusions, abandoned fixtures, city and date
fixes, playoff numbers and name aliases all arrive as small tables.  They are
joined as broadcasts where the planner finds them small enough, so the large
tables do not shuffle for them.

All seasons are cleaned in one job.  Match numbering within a season uses
``number_within`` (see ``crease.operators.numbering``), which spreads a
season over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.columns import NO_DATA, NOT_AVAILABLE, apply_rewrites, short_venue, tie_code
from crease.operators.ingest import abandoned_rows
from crease.operators.numbering import number_within
from crease.sources.tables import Corrections

SILVER_MATCH_COLUMNS = (
    "season", "match_no", "city", "venue", "team_1", "team_2", "toss_winner", "toss_decision",
    "umpire_1", "umpire_2", "umpire_3", "reserve_umpire", "match_referee", "winning_team",
    "losing_team", "tie", "outcome_by_runs", "outcome_by_wickets", "player_of_match",
    "match_date", "source_file",
)

SILVER_DELIVERY_COLUMNS = (
    "season", "match_date", "match_no", "over", "ball", "team_batting", "batter_on_strike",
    "batter_non_strike", "bowler", "batter_on_strike_runs", "extras_total", "extras_wide",
    "extras_legbye", "extras_noball", "extras_bye", "extras_penalty", "team_runs", "player_out",
    "kind", "fielder_involved_primary", "was_substitute_primary", "fielder_involved_secondary",
    "was_substitute_secondary", "fielder_involved_tertiary", "was_substitute_tertiary",
    "source_file",
)

TEAM_COLUMNS = ("team_1", "team_2", "toss_winner", "winning_team", "losing_team")
# Columns of the match table that name aliases rewrite, and the rules' target for each.
ALIASED_COLUMNS = dict.fromkeys(TEAM_COLUMNS, "team") | {"city": "city", "venue": "venue"}


def with_alias_rules(df: DataFrame, corrections: Corrections, *targets: str) -> DataFrame:
    """Add ``_<target>_rules``: the name-alias rules in ascending ``rule_order``, the same array in every row."""
    rule = F.struct("rule_order", "pattern", "replacement")

    def rules(target: str) -> Column:
        return corrections.name_aliases.where(F.col("target") == target).agg(F.sort_array(F.collect_list(rule))).scalar()

    return df.withColumns({f"_{target}_rules": rules(target) for target in targets})


def exclude_files(df: DataFrame, corrections: Corrections) -> DataFrame:
    """Drop rows of the excluded source files."""
    return df.join(corrections.excluded_files(), on="source_file", how="left_anti")


def exclude_matches(matches: DataFrame, corrections: Corrections) -> DataFrame:
    """Drop excluded (season, match) pairs; rows without a match number survive."""
    return matches.join(corrections.excluded_matches(), on=["season", "match"], how="left_anti")


def backfill_city(matches: DataFrame, corrections: Corrections) -> DataFrame:
    """A missing city takes the fix for (season, exact raw venue)."""
    fixes = corrections.venue_city_fixes.select(
        "season", "venue", F.col("city").alias("_fixed_city")
    )
    return (
        matches.join(fixes, on=["season", "venue"], how="left")
        .withColumn("city", F.coalesce(F.col("city"), F.col("_fixed_city")))
        .drop("_fixed_city")
    )


def corrected_date(df: DataFrame, corrections: Corrections, date_col: str) -> DataFrame:
    """Add ``_corrected_date`` (DATE): ``date_col`` moved by the date fixes for its season."""
    fixes = corrections.date_fixes.select(
        "season", F.col("from_date").alias(date_col), F.col("to_date").alias("_to_date")
    )
    return (
        df.join(fixes, on=["season", date_col], how="left")
        .withColumn("_corrected_date", F.coalesce(F.col("_to_date"), F.col(date_col)).try_cast("date"))
        .drop("_to_date")
    )


def season_fixtures(bronze: DataFrame, corrections: Corrections) -> DataFrame:
    """Bronze matches with a season, without the excluded ones, and the abandoned fixtures."""
    played = exclude_matches(exclude_files(bronze.where(F.col("season").isNotNull()), corrections), corrections)
    return played.unionByName(abandoned_rows(corrections.abandoned_fixtures))


def clean_matches(bronze: DataFrame, corrections: Corrections) -> DataFrame:
    """Silver matches for every season.

    Order: exclusions; abandoned fixtures appended; city fix on the raw
    venue; venue shortening; ``no_data`` for missing reserve umpire and
    referee; tie encoding; date fixes; numbering 1..n within each season by
    corrected date, original date, source match number and source file (NULLs
    last); NULL margins to -1; winner and loser renamed.
    """
    rows = backfill_city(season_fixtures(bronze, corrections), corrections)
    rows = rows.withColumns(
        {
            "venue": short_venue(F.col("venue")),
            "reserve_umpire": F.coalesce(F.col("reserve_umpire"), F.lit(NO_DATA)),
            "match_referee": F.coalesce(F.col("match_referee"), F.lit(NO_DATA)),
            "tie": tie_code(F.col("tie")),
        }
    )
    rows = corrected_date(rows, corrections, "date")
    numbered = number_within(
        rows,
        partition_cols=["season"],
        order_cols=[
            F.col("_corrected_date").asc_nulls_last(),
            F.col("date").asc_nulls_last(),
            F.col("match").asc_nulls_last(),
            F.col("source_file").asc_nulls_last(),
        ],
        output_col="match_no",
    )
    return numbered.select(
        F.col("season").cast("int"),
        F.col("match_no").cast("int"),
        "city", "venue", "team_1", "team_2", "toss_winner", "toss_decision",
        "umpire_1", "umpire_2", "umpire_3", "reserve_umpire", "match_referee",
        F.col("winner").alias("winning_team"),
        F.col("loser").alias("losing_team"),
        "tie",
        F.coalesce(F.col("outcome_by_runs"), F.lit(-1)).cast("int").alias("outcome_by_runs"),
        F.coalesce(F.col("outcome_by_wickets"), F.lit(-1)).cast("int").alias("outcome_by_wickets"),
        "player_of_match",
        F.col("_corrected_date").alias("match_date"),
        "source_file",
    )


def publish_matches(silver: DataFrame, corrections: Corrections) -> DataFrame:
    """The final all-seasons match table: one canonical spelling per team, city and venue."""
    rewrites = {c: apply_rewrites(F.col(c), F.col(f"_{target}_rules")) for c, target in ALIASED_COLUMNS.items()}
    return with_alias_rules(silver, corrections, "team", "city", "venue").withColumns(rewrites).select(*SILVER_MATCH_COLUMNS)


def backfill_match_numbers(bronze_deliveries: DataFrame, corrections: Corrections) -> DataFrame:
    """Match numbers per source file, unnumbered playoff matches taking the calendar's number.

    Stored bronze deliveries are clustered by source file, so the per-file
    reduction needs no shuffle; on other input it combines map-side first.
    """
    per_file = (
        exclude_files(bronze_deliveries.where(F.col("season").isNotNull()), corrections)
        .groupBy("source_file")
        .agg(
            F.first("season", ignorenulls=True).alias("season"),
            F.first("match_date", ignorenulls=True).alias("match_date"),
            F.first("match", ignorenulls=True).alias("source_match"),
        )
    )
    return with_playoff_numbers(per_file, corrections, "source_match", "match_no").select(
        "source_file", F.col("season").cast("int"), "match_date",
        F.col("source_match").cast("int"), F.col("match_no").cast("int"),
    )


def with_playoff_numbers(df: DataFrame, corrections: Corrections, match_col: str, out_col: str) -> DataFrame:
    """``out_col`` = ``match_col``, else the calendar number for (season, exact date text)."""
    calendar = corrections.playoff_numbers.select(
        "season", "match_date", F.col("match_number").alias("_calendar_number")
    )
    return (
        df.join(calendar, on=["season", "match_date"], how="left")
        .withColumn(out_col, F.coalesce(F.col(match_col), F.col("_calendar_number")).cast("int"))
        .drop("_calendar_number")
    )


def filled_deliveries(bronze_deliveries: DataFrame, corrections: Corrections) -> DataFrame:
    """Bronze deliveries without excluded files, with ``match_filled`` from the calendar."""
    return with_playoff_numbers(
        exclude_files(bronze_deliveries, corrections), corrections, "match", "match_filled"
    )


def audit_delivery_keys(bronze_deliveries: DataFrame, corrections: Corrections) -> DataFrame:
    """Files whose delivery rows still lack a season, match number or date after the backfill."""
    filled = filled_deliveries(bronze_deliveries, corrections)
    missing = filled.where(
        F.col("season").isNull() | F.col("match_filled").isNull() | F.col("match_date").isNull()
    )
    return missing.groupBy("source_file").agg(
        F.first("season").cast("int").alias("season"),
        F.first("match_filled").cast("int").alias("match"),
        F.first("match_date").alias("match_date"),
    )


def number_balls(deliveries: DataFrame) -> DataFrame:
    """``ball``: 1..n within (file, team, over) in document order.

    Wides and no-balls take a number, so it can pass 6, and a super over of
    the same team continues over 0's numbering.  A window over (file, team,
    over) holds one over of one match, so no task sees more than a few rows
    of any group.
    """
    order = Window.partitionBy("source_file", "team_playing", "over").orderBy(
        F.col("innings_pos").asc_nulls_first(), F.col("delivery_pos").asc_nulls_first(), F.col("wicket_pos").asc_nulls_first()
    )
    return deliveries.withColumn("ball", F.row_number().over(order))


def clean_deliveries(bronze_deliveries: DataFrame, corrections: Corrections) -> DataFrame:
    """Silver deliveries for every season.

    Order: excluded files dropped; rows without a season dropped; match
    numbers filled from the calendar on the original date; balls numbered;
    dates fixed; team names aliased; extras default to 0, dismissal fields to
    ``N/A`` and substitute flags to false.  Wicket-repeated rows stay.
    """
    rows = filled_deliveries(bronze_deliveries.where(F.col("season").isNotNull()), corrections)
    rows = number_balls(rows)
    rows = corrected_date(rows, corrections, "match_date")
    na = F.lit(NOT_AVAILABLE)

    def extra(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("int")

    return with_alias_rules(rows, corrections, "team").select(
        F.col("season").cast("int").alias("season"),
        F.col("_corrected_date").alias("match_date"),
        F.col("match_filled").alias("match_no"),
        F.col("over").cast("int").alias("over"),
        F.col("ball").cast("int").alias("ball"),
        apply_rewrites(F.col("team_playing"), F.col("_team_rules")).alias("team_batting"),
        "batter_on_strike",
        F.col("non_striker").alias("batter_non_strike"),
        "bowler",
        F.col("batter").alias("batter_on_strike_runs"),
        F.col("extras").alias("extras_total"),
        extra("wides").alias("extras_wide"),
        extra("legbyes").alias("extras_legbye"),
        extra("noballs").alias("extras_noball"),
        extra("byes").alias("extras_bye"),
        extra("penalty").alias("extras_penalty"),
        F.col("total").alias("team_runs"),
        F.coalesce(F.col("player_out"), na).alias("player_out"),
        F.coalesce(F.col("kind"), na).alias("kind"),
        F.coalesce(F.col("fielders_1"), na).alias("fielder_involved_primary"),
        F.coalesce(F.col("was_substitute_1"), F.lit(False)).alias("was_substitute_primary"),
        F.coalesce(F.col("fielders_2"), na).alias("fielder_involved_secondary"),
        F.coalesce(F.col("was_substitute_2"), F.lit(False)).alias("was_substitute_secondary"),
        F.coalesce(F.col("fielders_3"), na).alias("fielder_involved_tertiary"),
        F.coalesce(F.col("was_substitute_3"), F.lit(False)).alias("was_substitute_tertiary"),
        "source_file",
    )


def scored_deliveries(bronze_deliveries: DataFrame, corrections: Corrections) -> DataFrame:
    """Deliveries of the main innings for scoring: one row each, and one more for every further wicket on it.

    Super overs (the innings after the second) are left out.  ``runs``,
    ``non_wide`` and ``legal`` count on a delivery's first row only.  A batter
    who retires hurt is not out, so ``wicket`` is 0 for that row.
    """
    rows = filled_deliveries(bronze_deliveries.where("season IS NOT NULL AND innings_pos < 2"), corrections)
    first = F.coalesce(F.col("wicket_pos"), F.lit(0)) == 0
    wide, noball = (F.coalesce(F.col(c), F.lit(0)) > 0 for c in ("wides", "noballs"))
    out = F.col("player_out").isNotNull() & ~F.coalesce(F.col("kind"), F.lit("")).isin("retired hurt", "retired not out")
    return with_alias_rules(rows, corrections, "team").select(
        "source_file", F.col("season").cast("int").alias("season"), F.col("match_filled").alias("match_no"), "innings_pos",
        apply_rewrites(F.col("team_playing"), F.col("_team_rules")).alias("team"),
        F.col("over").cast("int").alias("over"), "delivery_pos", "wicket_pos",
        F.least("batter_on_strike", "non_striker").alias("batter_a"), F.greatest("batter_on_strike", "non_striker").alias("batter_b"),
        F.when(first, F.coalesce("total", F.lit(0))).otherwise(0).alias("runs"),
        (first & ~wide).cast("int").alias("non_wide"), (first & ~wide & ~noball).cast("int").alias("legal"),
        out.cast("int").alias("wicket"), "player_out",
    )


def consolidate_seasons(*tables: DataFrame) -> DataFrame:
    """Stack per-season or per-batch tables of one layout into one, keeping duplicates."""
    if not tables:
        raise ValueError("no tables to stack")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out
