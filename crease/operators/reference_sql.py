"""Reference SQL for DuckDB, used to test the Spark jobs.

Each statement reads the archive's tables registered as DuckDB views under
their own names (``match_files`` and the correction tables) and states what
one job returns, written independently of the Spark code: JSON is read with
DuckDB's path functions and the name aliases are applied by a recursive CTE.
The statements are composed from shared CTE blocks; ``QUERIES`` maps job
names to complete statements.
"""

from __future__ import annotations

# Current version of each landed .json file that is a JSON object.
DOCUMENTS = """
current_files AS (
    SELECT file_name, modified, content FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_name ORDER BY modified DESC NULLS LAST, content DESC NULLS LAST) AS rn
        FROM match_files) WHERE rn = 1
),
docs AS (
    SELECT file_name AS source_file, modified,
           CAST(CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' THEN content END AS JSON) AS j
    FROM current_files
    WHERE ends_with(file_name, '.json') AND json_valid(content) AND json_type(content) = 'OBJECT'
),
doc_keys AS (
    SELECT source_file, j,
           json_extract_string(j, '$.info.dates[0]') AS d0,
           CASE WHEN TRY_CAST(substr(json_extract_string(j, '$.info.dates[0]'), 1, 4) AS INTEGER) BETWEEN 2008 AND 2022
                THEN TRY_CAST(substr(json_extract_string(j, '$.info.dates[0]'), 1, 4) AS INTEGER) - 2007 END AS season,
           TRY_CAST(json_extract_string(j, '$.info.event.match_number') AS INTEGER) AS match
    FROM docs
)"""

BRONZE_MATCHES = DOCUMENTS + """,
match_fields AS (
    SELECT k.*,
           json_extract(j, '$.info.teams') AS teams_json,
           json_extract_string(j, '$.info.teams[*]') AS teams,
           json_array_length(json_extract(j, '$.info.teams')) AS nteams,
           json_extract_string(j, '$.info.outcome.result') AS result,
           coalesce(json_extract_string(j, '$.info.outcome.eliminator'),
                    json_extract_string(j, '$.info.outcome.winner')) AS w,
           json_extract(j, '$.info.outcome.by') AS by_json
    FROM doc_keys k
),
bronze_matches AS (
    SELECT source_file, season, match,
           TRY_CAST(json_extract_string(j, '$.meta.revision') AS INTEGER) AS revision,
           json_extract_string(j, '$.info.city') AS city,
           json_extract_string(j, '$.info.venue') AS venue,
           CASE WHEN nteams = 2 THEN json_extract_string(j, '$.info.teams[1]') END AS team_1,
           CASE WHEN nteams = 2 THEN json_extract_string(j, '$.info.teams[0]') END AS team_2,
           json_extract_string(j, '$.info.toss.winner') AS toss_winner,
           json_extract_string(j, '$.info.toss.decision') AS toss_decision,
           json_extract_string(j, '$.info.officials.umpires[0]') AS umpire_1,
           json_extract_string(j, '$.info.officials.umpires[1]') AS umpire_2,
           json_extract_string(j, '$.info.officials.tv_umpires[0]') AS umpire_3,
           json_extract_string(j, '$.info.officials.reserve_umpires[0]') AS reserve_umpire,
           json_extract_string(j, '$.info.officials.match_referees[0]') AS match_referee,
           CASE WHEN result = 'no result' THEN 'no_result' WHEN teams_json IS NOT NULL THEN w END AS winner,
           CASE WHEN result = 'no result' THEN 'no_result'
                WHEN teams_json IS NOT NULL AND list_contains(teams, w) THEN list_filter(teams, lambda t: t <> w)[1] END AS loser,
           CASE WHEN result = 'tie' THEN 'tie' WHEN result = 'no result' THEN 'no_result' END AS tie,
           CASE WHEN by_json IS NOT NULL
                THEN coalesce(TRY_CAST(json_extract_string(by_json, '$.runs') AS INTEGER), 0) END AS outcome_by_runs,
           CASE WHEN by_json IS NOT NULL
                THEN coalesce(TRY_CAST(json_extract_string(by_json, '$.wickets') AS INTEGER), 0) END AS outcome_by_wickets,
           coalesce(json_extract_string(j, '$.info.player_of_match[0]'),
                    CASE WHEN result = 'no result' THEN 'no_result' END) AS player_of_match,
           d0 AS date
    FROM match_fields
)"""

SILVER_MATCHES = BRONZE_MATCHES + """,
played AS (
    SELECT * FROM bronze_matches b
    WHERE season IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM excluded_sources e
                      WHERE e.kind = 'file' AND e.source_file = b.source_file)
      AND NOT EXISTS (SELECT 1 FROM excluded_sources e
                      WHERE e.kind = 'match' AND e.season = b.season AND e.match_number = b.match)
),
abandoned AS (
    SELECT DISTINCT ON (season, source_number)
           CAST(NULL AS VARCHAR) AS source_file, CAST(season AS INTEGER) AS season,
           CAST(source_number AS INTEGER) AS match, CAST(NULL AS INTEGER) AS revision,
           city, venue, team_1, team_2,
           'match_abandoned' AS toss_winner, 'match_abandoned' AS toss_decision,
           'match_abandoned' AS umpire_1, 'match_abandoned' AS umpire_2, 'match_abandoned' AS umpire_3,
           'match_abandoned' AS reserve_umpire, 'match_abandoned' AS match_referee,
           'match_abandoned' AS winner, 'match_abandoned' AS loser, '-1' AS tie,
           -1 AS outcome_by_runs, -1 AS outcome_by_wickets, 'match_abandoned' AS player_of_match,
           match_date AS date
    FROM abandoned_fixtures
),
fixtures AS (SELECT * FROM played UNION ALL BY NAME SELECT * FROM abandoned),
city_fixes AS (SELECT DISTINCT ON (season, venue) season, venue, city FROM venue_city_fixes),
moved_dates AS (SELECT DISTINCT ON (season, from_date) season, from_date, to_date FROM date_fixes),
shaped AS (
    SELECT f.season, f.match, f.source_file, f.date,
           coalesce(f.city, c.city) AS city,
           CASE WHEN contains(f.venue, ',') THEN split_part(f.venue, ',', 1)
                WHEN ends_with(f.venue, 'Stadium') THEN f.venue
                WHEN strpos(f.venue, 'Stadium') > 0 THEN substr(f.venue, 1, strpos(f.venue, 'Stadium') + 6)
                ELSE f.venue || ' Stadium' END AS venue,
           f.team_1, f.team_2, f.toss_winner, f.toss_decision, f.umpire_1, f.umpire_2, f.umpire_3,
           coalesce(f.reserve_umpire, 'no_data') AS reserve_umpire,
           coalesce(f.match_referee, 'no_data') AS match_referee,
           f.winner, f.loser,
           CASE WHEN f.tie = 'tie' THEN 1 WHEN f.tie = '-1' THEN -1 ELSE 0 END AS tie,
           coalesce(f.outcome_by_runs, -1) AS outcome_by_runs,
           coalesce(f.outcome_by_wickets, -1) AS outcome_by_wickets,
           f.player_of_match,
           TRY_CAST(coalesce(m.to_date, f.date) AS DATE) AS match_date
    FROM fixtures f
    LEFT JOIN city_fixes c ON c.season = f.season AND c.venue = f.venue
    LEFT JOIN moved_dates m ON m.season = f.season AND m.from_date = f.date
),
silver_matches AS (
    SELECT season,
           CAST(row_number() OVER (PARTITION BY season ORDER BY match_date NULLS LAST, date NULLS LAST,
                                   match NULLS LAST, source_file NULLS LAST) AS INTEGER) AS match_no,
           city, venue, team_1, team_2, toss_winner, toss_decision, umpire_1, umpire_2, umpire_3,
           reserve_umpire, match_referee, winner AS winning_team, loser AS losing_team, tie,
           outcome_by_runs, outcome_by_wickets, player_of_match, match_date, source_file
    FROM shaped
)"""

FINAL_MATCHES = SILVER_MATCHES + """,
rules AS (
    SELECT CAST(row_number() OVER (ORDER BY rule_order) AS INTEGER) AS step, target, pattern, replacement
    FROM name_aliases
),
rewritten AS (
    SELECT 0 AS step, * FROM silver_matches
    UNION ALL
    SELECT r.step, w.season, w.match_no,
           CASE WHEN r.target = 'city' THEN regexp_replace(w.city, r.pattern, r.replacement, 'g') ELSE w.city END,
           CASE WHEN r.target = 'venue' THEN regexp_replace(w.venue, r.pattern, r.replacement, 'g') ELSE w.venue END,
           CASE WHEN r.target = 'team' THEN regexp_replace(w.team_1, r.pattern, r.replacement, 'g') ELSE w.team_1 END,
           CASE WHEN r.target = 'team' THEN regexp_replace(w.team_2, r.pattern, r.replacement, 'g') ELSE w.team_2 END,
           CASE WHEN r.target = 'team' THEN regexp_replace(w.toss_winner, r.pattern, r.replacement, 'g') ELSE w.toss_winner END,
           w.toss_decision, w.umpire_1, w.umpire_2, w.umpire_3, w.reserve_umpire, w.match_referee,
           CASE WHEN r.target = 'team' THEN regexp_replace(w.winning_team, r.pattern, r.replacement, 'g') ELSE w.winning_team END,
           CASE WHEN r.target = 'team' THEN regexp_replace(w.losing_team, r.pattern, r.replacement, 'g') ELSE w.losing_team END,
           w.tie, w.outcome_by_runs, w.outcome_by_wickets, w.player_of_match, w.match_date, w.source_file
    FROM rewritten w JOIN rules r ON r.step = w.step + 1
),
final_matches AS (
    SELECT * EXCLUDE (step) FROM rewritten WHERE step = (SELECT count(*) FROM rules)
)"""

BRONZE_DELIVERIES = DOCUMENTS + """,
innings_rows AS (
    SELECT source_file, season, match, d0 AS match_date,
           unnest(json_extract(j, '$.innings[*]')) AS inn,
           generate_subscripts(json_extract(j, '$.innings[*]'), 1) - 1 AS innings_pos
    FROM doc_keys
),
over_rows AS (
    SELECT source_file, season, match, match_date, innings_pos,
           json_extract_string(inn, '$.team') AS team_playing,
           unnest(json_extract(inn, '$.overs[*]')) AS ov
    FROM innings_rows
),
delivery_rows AS (
    SELECT source_file, season, match, match_date, innings_pos, team_playing,
           TRY_CAST(json_extract_string(ov, '$.over') AS BIGINT) AS over,
           unnest(json_extract(ov, '$.deliveries[*]')) AS d,
           generate_subscripts(json_extract(ov, '$.deliveries[*]'), 1) - 1 AS delivery_pos
    FROM over_rows
),
wicket_rows AS (
    SELECT *,
           unnest(CASE WHEN coalesce(len(json_extract(d, '$.wickets[*]')), 0) = 0 THEN [CAST(NULL AS JSON)]
                       ELSE json_extract(d, '$.wickets[*]') END) AS w,
           unnest(CASE WHEN coalesce(len(json_extract(d, '$.wickets[*]')), 0) = 0 THEN [CAST(NULL AS BIGINT)]
                       ELSE range(len(json_extract(d, '$.wickets[*]'))) END) AS wicket_pos
    FROM delivery_rows
),
bronze_deliveries AS (
    SELECT source_file, season, match, over, match_date, team_playing,
           json_extract_string(d, '$.batter') AS batter_on_strike,
           json_extract_string(d, '$.bowler') AS bowler,
           TRY_CAST(json_extract_string(d, '$.extras.byes') AS BIGINT) AS byes,
           TRY_CAST(json_extract_string(d, '$.extras.legbyes') AS BIGINT) AS legbyes,
           TRY_CAST(json_extract_string(d, '$.extras.noballs') AS BIGINT) AS noballs,
           TRY_CAST(json_extract_string(d, '$.extras.penalty') AS BIGINT) AS penalty,
           TRY_CAST(json_extract_string(d, '$.extras.wides') AS BIGINT) AS wides,
           json_extract_string(d, '$.non_striker') AS non_striker,
           TRY_CAST(json_extract_string(d, '$.runs.batter') AS BIGINT) AS batter,
           TRY_CAST(json_extract_string(d, '$.runs.extras') AS BIGINT) AS extras,
           TRY_CAST(json_extract_string(d, '$.runs.total') AS BIGINT) AS total,
           json_extract_string(w, '$.kind') AS kind,
           json_extract_string(w, '$.player_out') AS player_out,
           json_extract_string(w, '$.fielders[0].name') AS fielders_1,
           TRY_CAST(json_extract_string(w, '$.fielders[0].substitute') AS BOOLEAN) AS was_substitute_1,
           json_extract_string(w, '$.fielders[1].name') AS fielders_2,
           TRY_CAST(json_extract_string(w, '$.fielders[1].substitute') AS BOOLEAN) AS was_substitute_2,
           json_extract_string(w, '$.fielders[2].name') AS fielders_3,
           TRY_CAST(json_extract_string(w, '$.fielders[2].substitute') AS BOOLEAN) AS was_substitute_3,
           CAST(innings_pos AS INTEGER) AS innings_pos, CAST(delivery_pos AS INTEGER) AS delivery_pos,
           CAST(wicket_pos AS INTEGER) AS wicket_pos
    FROM wicket_rows
)"""

FILLED_DELIVERIES = BRONZE_DELIVERIES + """,
calendar AS (SELECT DISTINCT ON (season, match_date) season, match_date, match_number FROM playoff_numbers),
filled AS (
    SELECT b.*, CAST(coalesce(b.match, c.match_number) AS INTEGER) AS match_filled
    FROM bronze_deliveries b
    LEFT JOIN calendar c ON c.season = b.season AND c.match_date = b.match_date
    WHERE NOT EXISTS (SELECT 1 FROM excluded_sources e WHERE e.kind = 'file' AND e.source_file = b.source_file)
)"""

SILVER_DELIVERIES = FILLED_DELIVERIES + """,
team_rules AS (
    SELECT CAST(row_number() OVER (ORDER BY rule_order) AS INTEGER) AS step, pattern, replacement
    FROM name_aliases WHERE target = 'team'
),
team_names AS (
    SELECT 0 AS step, name AS original, name AS renamed
    FROM (SELECT DISTINCT team_playing AS name FROM filled WHERE team_playing IS NOT NULL)
    UNION ALL
    SELECT r.step, t.original, regexp_replace(t.renamed, r.pattern, r.replacement, 'g')
    FROM team_names t JOIN team_rules r ON r.step = t.step + 1
),
canonical_teams AS (
    SELECT original, renamed FROM team_names WHERE step = (SELECT count(*) FROM team_rules)
),
moved AS (SELECT DISTINCT ON (season, from_date) season, from_date, to_date FROM date_fixes),
silver_deliveries AS (
    SELECT f.season,
           TRY_CAST(coalesce(m.to_date, f.match_date) AS DATE) AS match_date,
           f.match_filled AS match_no,
           CAST(f.over AS INTEGER) AS over,
           CAST(row_number() OVER (PARTITION BY f.source_file, f.team_playing, f.over
                                   ORDER BY f.innings_pos, f.delivery_pos, f.wicket_pos NULLS FIRST) AS INTEGER) AS ball,
           t.renamed AS team_batting,
           f.batter_on_strike, f.non_striker AS batter_non_strike, f.bowler,
           f.batter AS batter_on_strike_runs, f.extras AS extras_total,
           CAST(coalesce(f.wides, 0) AS INTEGER) AS extras_wide,
           CAST(coalesce(f.legbyes, 0) AS INTEGER) AS extras_legbye,
           CAST(coalesce(f.noballs, 0) AS INTEGER) AS extras_noball,
           CAST(coalesce(f.byes, 0) AS INTEGER) AS extras_bye,
           CAST(coalesce(f.penalty, 0) AS INTEGER) AS extras_penalty,
           f.total AS team_runs,
           coalesce(f.player_out, 'N/A') AS player_out,
           coalesce(f.kind, 'N/A') AS kind,
           coalesce(f.fielders_1, 'N/A') AS fielder_involved_primary,
           coalesce(f.was_substitute_1, false) AS was_substitute_primary,
           coalesce(f.fielders_2, 'N/A') AS fielder_involved_secondary,
           coalesce(f.was_substitute_2, false) AS was_substitute_secondary,
           coalesce(f.fielders_3, 'N/A') AS fielder_involved_tertiary,
           coalesce(f.was_substitute_3, false) AS was_substitute_tertiary,
           f.source_file
    FROM filled f
    LEFT JOIN moved m ON m.season = f.season AND m.from_date = f.match_date
    LEFT JOIN canonical_teams t ON t.original = f.team_playing
    WHERE f.season IS NOT NULL
)"""


def _with(blocks: str, body: str) -> str:
    return "WITH RECURSIVE " + blocks.strip() + "\n" + body.strip()


_DECIDED = "{c} IS NOT NULL AND {c} NOT IN ('match_abandoned', 'no_result')"

QUERIES: dict[str, str] = {
    "ingest_matches": _with(BRONZE_MATCHES, "SELECT * FROM bronze_matches"),
    "ingest_deliveries": _with(BRONZE_DELIVERIES, "SELECT * FROM bronze_deliveries"),
    "clean_matches": _with(SILVER_MATCHES, "SELECT * FROM silver_matches"),
    "publish_matches": _with(FINAL_MATCHES, "SELECT * FROM final_matches"),
    "clean_deliveries": _with(SILVER_DELIVERIES, "SELECT * FROM silver_deliveries"),
    "list_seasons": _with(BRONZE_MATCHES, "SELECT DISTINCT season FROM bronze_matches WHERE season IS NOT NULL"),
    "backfill_match_numbers": _with(
        FILLED_DELIVERIES,
        """SELECT source_file, any_value(season) AS season, any_value(match_date) AS match_date,
                  any_value(match) AS source_match, any_value(match_filled) AS match_no
           FROM filled WHERE season IS NOT NULL GROUP BY source_file""",
    ),
    "audit_delivery_keys": _with(
        FILLED_DELIVERIES,
        """SELECT source_file, any_value(season) AS season, any_value(match_filled) AS match,
                  any_value(match_date) AS match_date
           FROM filled WHERE season IS NULL OR match_filled IS NULL OR match_date IS NULL
           GROUP BY source_file""",
    ),
    "team_wins": _with(
        FINAL_MATCHES,
        f"""SELECT winning_team, count(*) AS matches_won FROM final_matches
            WHERE {_DECIDED.format(c='winning_team')} GROUP BY winning_team""",
    ),
    "team_losses": _with(
        FINAL_MATCHES,
        f"""SELECT losing_team, count(*) AS matches_lost FROM final_matches
            WHERE {_DECIDED.format(c='losing_team')} GROUP BY losing_team""",
    ),
    "season_points": _with(
        FINAL_MATCHES,
        f"""SELECT season, winning_team, count(*) AS matches_won, 2 * count(*) AS points FROM final_matches
            WHERE {_DECIDED.format(c='winning_team')} GROUP BY season, winning_team""",
    ),
    "teams_per_season": _with(
        FINAL_MATCHES, "SELECT season, count(DISTINCT team_1) AS number_of_teams FROM final_matches GROUP BY season"
    ),
    "toss_summary": _with(
        FINAL_MATCHES,
        f"""SELECT toss_winner, bat + field AS times_won, bat AS toss_win_bat, field AS toss_win_field FROM (
              SELECT toss_winner,
                     CAST(sum(CASE WHEN toss_decision = 'bat' THEN 1 END) AS BIGINT) AS bat,
                     CAST(sum(CASE WHEN toss_decision = 'field' THEN 1 END) AS BIGINT) AS field
              FROM final_matches
              WHERE {_DECIDED.format(c='toss_winner')} AND {_DECIDED.format(c='toss_decision')}
              GROUP BY toss_winner)""",
    ),
    "player_awards": _with(
        FINAL_MATCHES,
        f"""SELECT player_of_match AS player_of_the_match, count(*) AS number_of_times,
                   string_agg(CAST(match_no AS VARCHAR) || '-' || CAST(season AS VARCHAR), ' | '
                              ORDER BY season, match_no) AS awarded_in
            FROM final_matches WHERE {_DECIDED.format(c='player_of_match')} GROUP BY player_of_match""",
    ),
    "matches_by_city": _with(
        FINAL_MATCHES, "SELECT city, count(venue) AS total_matches_played FROM final_matches GROUP BY city"
    ),
    "matches_by_venue": _with(
        FINAL_MATCHES,
        "SELECT city, venue, count(venue) AS total_matches_played FROM final_matches GROUP BY city, venue",
    ),
    "umpire_stats": _with(
        FINAL_MATCHES,
        """SELECT p.umpire, p.n AS as_primary_umpire,
                  (SELECT count(*) FROM final_matches f WHERE f.umpire_3 = p.umpire) AS as_third_umpire,
                  (SELECT count(*) FROM final_matches f WHERE f.reserve_umpire = p.umpire) AS as_reserve_umpire
           FROM (SELECT umpire, count(*) AS n FROM (
                    SELECT umpire_1 AS umpire FROM final_matches UNION ALL SELECT umpire_2 FROM final_matches)
                 WHERE umpire IS NOT NULL AND umpire <> 'match_abandoned' GROUP BY umpire) p""",
    ),
    "season_standings": _with(
        FINAL_MATCHES,
        """SELECT season, team, count(*) FILTER (WHERE role = 'side') AS played,
                  count(*) FILTER (WHERE role = 'won') AS won,
                  count(*) FILTER (WHERE role = 'lost') AS lost,
                  count(*) FILTER (WHERE role = 'side' AND tie = 1) AS tied,
                  count(*) FILTER (WHERE role = 'side' AND winning_team = 'no_result') AS no_result,
                  count(*) FILTER (WHERE role = 'side' AND tie = -1) AS abandoned,
                  2 * count(*) FILTER (WHERE role = 'won') AS points
           FROM (SELECT season, tie, winning_team, team_1 AS team, 'side' AS role FROM final_matches
                 UNION ALL SELECT season, tie, winning_team, team_2, 'side' FROM final_matches
                           WHERE team_2 IS DISTINCT FROM team_1
                 UNION ALL SELECT season, tie, winning_team, winning_team, 'won' FROM final_matches
                 UNION ALL SELECT season, tie, winning_team, losing_team, 'lost' FROM final_matches)
           WHERE team IS NOT NULL GROUP BY season, team HAVING count(*) FILTER (WHERE role = 'side') > 0""",
    ),
    "head_to_head": _with(
        FINAL_MATCHES,
        """SELECT team_a, team_b, count(*) AS matches,
                  count(*) FILTER (WHERE winning_team = team_a) AS team_a_wins,
                  count(*) FILTER (WHERE winning_team = team_b) AS team_b_wins,
                  count(*) - count(*) FILTER (WHERE winning_team = team_a)
                           - count(*) FILTER (WHERE winning_team = team_b) AS undecided
           FROM (SELECT least(team_1, team_2) AS team_a, greatest(team_1, team_2) AS team_b, winning_team
                 FROM final_matches WHERE team_1 IS NOT NULL AND team_2 IS NOT NULL AND team_1 <> team_2)
           GROUP BY team_a, team_b""",
    ),
    "umpire_pairs": _with(
        FINAL_MATCHES,
        """SELECT least(umpire_1, umpire_2) AS umpire_a, greatest(umpire_1, umpire_2) AS umpire_b, count(*) AS matches
           FROM final_matches
           WHERE umpire_1 IS NOT NULL AND umpire_2 IS NOT NULL AND umpire_1 <> umpire_2
             AND umpire_1 <> 'match_abandoned' AND umpire_2 <> 'match_abandoned'
           GROUP BY 1, 2""",
    ),
    "margin_summary": _with(
        FINAL_MATCHES,
        """SELECT season, count(*) FILTER (WHERE outcome_by_runs > 0) AS wins_by_runs,
                  count(*) FILTER (WHERE outcome_by_wickets > 0) AS wins_by_wickets,
                  avg(outcome_by_runs) FILTER (WHERE outcome_by_runs > 0) AS avg_runs_margin,
                  avg(outcome_by_wickets) FILTER (WHERE outcome_by_wickets > 0) AS avg_wickets_margin
           FROM final_matches GROUP BY season""",
    ),
    "innings_totals": _with(
        SILVER_DELIVERIES,
        """SELECT season, match_no, team_batting AS team, CAST(sum(team_runs) AS BIGINT) AS runs_scored,
                  count(DISTINCT player_out) - 1 AS wicket, max(over) AS over
           FROM silver_deliveries WHERE match_no IS NOT NULL GROUP BY season, match_no, team_batting""",
    ),
    "batter_totals": _with(
        SILVER_DELIVERIES,
        """SELECT season, match_no, team_batting AS team, batter_on_strike AS batter,
                  CAST(sum(batter_on_strike_runs) AS BIGINT) AS runs, count(*) AS balls
           FROM silver_deliveries WHERE match_no IS NOT NULL AND extras_wide = 0
           GROUP BY season, match_no, team_batting, batter_on_strike""",
    ),
    "bowler_overs": _with(
        SILVER_DELIVERIES,
        """SELECT season, match_no, team, bowler,
                  CASE WHEN n < 24 THEN CAST(n // 6 AS VARCHAR) || '.' || CAST(n % 6 AS VARCHAR)
                       ELSE CAST(CAST(round(n / 6.0) AS BIGINT) AS VARCHAR) || '.0' END AS bowls_bowled
           FROM (SELECT season, match_no, team_batting AS team, bowler, count(*) AS n
                 FROM silver_deliveries WHERE match_no IS NOT NULL AND extras_wide = 0
                 GROUP BY season, match_no, team_batting, bowler)""",
    ),
    "season_summary": _with(
        SILVER_DELIVERIES,
        """SELECT season, count(DISTINCT source_file) AS matches, count(*) AS deliveries,
                  CAST(sum(team_runs) AS BIGINT) AS runs,
                  count(*) FILTER (WHERE player_out <> 'N/A') AS wickets,
                  count(*) FILTER (WHERE batter_on_strike_runs = 4) AS fours,
                  count(*) FILTER (WHERE batter_on_strike_runs = 6) AS sixes,
                  CAST(sum(extras_total) AS BIGINT) AS extras
           FROM silver_deliveries GROUP BY season""",
    ),
    "bowling_figures": _with(
        SILVER_DELIVERIES,
        """SELECT season, match_no, team_batting AS team, bowler,
                  count(*) FILTER (WHERE extras_wide = 0 AND extras_noball = 0) AS balls,
                  CAST(sum(batter_on_strike_runs + extras_wide + extras_noball) AS BIGINT) AS runs_conceded,
                  count(*) FILTER (WHERE kind IN ('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled',
                                                  'hit wicket')) AS wickets,
                  CAST(sum(batter_on_strike_runs + extras_wide + extras_noball) AS DOUBLE) * 6
                    / nullif(count(*) FILTER (WHERE extras_wide = 0 AND extras_noball = 0), 0) AS economy
           FROM silver_deliveries WHERE match_no IS NOT NULL
           GROUP BY season, match_no, team_batting, bowler""",
    ),
    "dismissal_kinds_by_season": _with(
        SILVER_DELIVERIES,
        """SELECT season, kind, count(*) AS dismissals FROM silver_deliveries
           WHERE player_out <> 'N/A' GROUP BY season, kind""",
    ),
    "top_innings_totals": _with(
        SILVER_DELIVERIES,
        """SELECT * FROM (
              SELECT source_file, season, match_no, team, runs,
                     CAST(rank() OVER (ORDER BY runs DESC) AS INTEGER) AS rank
              FROM (SELECT source_file, team_batting AS team, any_value(season) AS season,
                           any_value(match_no) AS match_no, CAST(sum(team_runs) AS BIGINT) AS runs
                    FROM silver_deliveries GROUP BY source_file, team_batting))
           WHERE rank <= 20""",
    ),
}

_KINDS = "('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket')"

QUERIES.update({
    "abandoned_rows": _with(
        SILVER_MATCHES,
        """SELECT source_file, season, match, revision, city, venue, team_1, team_2, toss_winner, toss_decision,
                  umpire_1, umpire_2, umpire_3, reserve_umpire, match_referee, winner, loser, tie,
                  CAST(outcome_by_runs AS INTEGER) AS outcome_by_runs,
                  CAST(outcome_by_wickets AS INTEGER) AS outcome_by_wickets, player_of_match, date
           FROM abandoned""",
    ),
    "validate_documents": """
        WITH latest AS (
            SELECT file_name, modified, content FROM (
                SELECT *, row_number() OVER (PARTITION BY file_name
                                             ORDER BY modified DESC NULLS LAST, content DESC NULLS LAST) AS rn
                FROM match_files) WHERE rn = 1
        ),
        checked AS (
            SELECT file_name, modified,
                   ends_with(file_name, '.json') AS json_name,
                   coalesce(json_type(TRY_CAST(content AS JSON)) = 'OBJECT', false) AS parsed,
                   TRY_CAST(content AS JSON) AS j
            FROM latest
        ),
        reasons AS (
            SELECT file_name, 'not_json_name' AS reason, modified FROM checked WHERE NOT json_name
            UNION ALL SELECT file_name, 'unparseable', modified FROM checked WHERE json_name AND NOT parsed
            UNION ALL SELECT file_name, 'no_season', modified FROM checked
                WHERE json_name AND parsed AND coalesce(TRY_CAST(substr(json_extract_string(j, '$.info.dates[0]'), 1, 4)
                                                                 AS INTEGER) BETWEEN 2008 AND 2022, false) = false
            UNION ALL SELECT file_name, 'team_count', modified FROM checked
                WHERE json_name AND parsed AND coalesce(json_array_length(json_extract(j, '$.info.teams')), -1) <> 2
            UNION ALL SELECT file_name, 'no_match_number', modified FROM checked
                WHERE json_name AND parsed
                  AND TRY_CAST(json_extract_string(j, '$.info.event.match_number') AS INTEGER) IS NULL
        )
        SELECT file_name AS source_file, reason, modified FROM reasons""",
    "duplicate_documents": _with(
        BRONZE_MATCHES,
        """SELECT * FROM (
              SELECT date AS match_date, least(team_1, team_2) AS team_a, greatest(team_1, team_2) AS team_b, venue,
                     count(DISTINCT source_file) AS n_files,
                     list_sort(list(DISTINCT source_file)) AS files
              FROM bronze_matches
              WHERE date IS NOT NULL AND venue IS NOT NULL AND team_1 IS NOT NULL AND team_2 IS NOT NULL
              GROUP BY 1, 2, 3, 4)
           WHERE n_files >= 2""",
    ),
    "team_win_loss": _with(
        FINAL_MATCHES,
        f"""SELECT w.team, w.matches_won, l.matches_lost
            FROM (SELECT winning_team AS team, count(*) AS matches_won FROM final_matches
                  WHERE {_DECIDED.format(c='winning_team')} GROUP BY 1) w
            JOIN (SELECT losing_team AS team, count(*) AS matches_lost FROM final_matches
                  WHERE {_DECIDED.format(c='losing_team')} GROUP BY 1) l ON l.team = w.team""",
    ),
    "player_awards_by_season": _with(
        FINAL_MATCHES,
        f"""SELECT season, player_of_match, count(*) AS number_of_times FROM final_matches
            WHERE {_DECIDED.format(c='player_of_match')} GROUP BY season, player_of_match""",
    ),
    "toss_match_outcome": _with(
        FINAL_MATCHES,
        f"""SELECT season, count(*) AS matches, count(*) FILTER (WHERE toss_winner = winning_team) AS toss_winner_won,
                   count(*) FILTER (WHERE toss_winner = winning_team) / count(*) AS share
            FROM final_matches WHERE {_DECIDED.format(c='winning_team')} AND toss_winner IS NOT NULL
            GROUP BY season""",
    ),
    "venue_toss_split": _with(
        FINAL_MATCHES,
        """SELECT venue, bat + field + ab AS total_matches, bat + field AS toss_times, bat AS toss_win_bat,
                  field AS toss_win_field, ab AS match_abandoned
           FROM (SELECT venue, count(*) FILTER (WHERE toss_decision = 'bat') AS bat,
                        count(*) FILTER (WHERE toss_decision = 'field') AS field,
                        count(*) FILTER (WHERE toss_decision = 'match_abandoned') AS ab
                 FROM final_matches GROUP BY venue)""",
    ),
    "venue_stats": _with(
        FINAL_MATCHES,
        """SELECT v.city, v.venue, v.total_matches_played, t.ab AS matches_abandoned, t.bat + t.field AS toss_times,
                  t.bat AS batting_happened_first, t.field AS fielding_happened_first
           FROM (SELECT city, venue, count(venue) AS total_matches_played FROM final_matches
                 WHERE venue IS NOT NULL GROUP BY city, venue) v
           JOIN (SELECT venue, count(*) FILTER (WHERE toss_decision = 'bat') AS bat,
                        count(*) FILTER (WHERE toss_decision = 'field') AS field,
                        count(*) FILTER (WHERE toss_decision = 'match_abandoned') AS ab
                 FROM final_matches WHERE venue IS NOT NULL GROUP BY venue) t ON t.venue = v.venue""",
    ),
    "wide_adjusted_balls": _with(
        SILVER_DELIVERIES,
        """SELECT season, match_no, team_batting AS team, over, ball, source_file,
                  CAST(CASE WHEN lag(extras_wide) OVER w >= 1 THEN ball - 1 ELSE ball END AS INTEGER) AS adjusted_ball
           FROM silver_deliveries WHERE match_no IS NOT NULL
           WINDOW w AS (PARTITION BY season, match_no, team_batting ORDER BY over, ball, source_file)""",
    ),
    "innings_last_ball": _with(
        SILVER_DELIVERIES,
        """SELECT season, match_no, team, ball FROM (
              SELECT season, match_no, team_batting AS team,
                     CAST(CASE WHEN lag(extras_wide) OVER w >= 1 THEN ball - 1 ELSE ball END AS INTEGER) AS ball,
                     row_number() OVER (PARTITION BY season, match_no, team_batting
                                        ORDER BY over DESC, ball DESC, source_file DESC) AS from_end
              FROM silver_deliveries WHERE match_no IS NOT NULL
              WINDOW w AS (PARTITION BY season, match_no, team_batting ORDER BY over, ball, source_file))
           WHERE from_end = 1""",
    ),
    "boundary_counts": _with(
        SILVER_DELIVERIES,
        """SELECT season, match_no, batter_on_strike AS batter,
                  count(*) FILTER (WHERE batter_on_strike_runs = 4) AS fours,
                  count(*) FILTER (WHERE batter_on_strike_runs = 6) AS sixes
           FROM silver_deliveries WHERE match_no IS NOT NULL GROUP BY season, match_no, batter_on_strike""",
    ),
    "dismissals": _with(
        SILVER_DELIVERIES,
        """SELECT season, match_no, team_batting AS team, over, ball, source_file, player_out AS batsmen,
                  CASE WHEN kind = 'run out' THEN 'run out (' || fielder_involved_primary || '/'
                                                  || fielder_involved_secondary || ')'
                       WHEN kind = 'bowled' THEN 'b ' || bowler
                       WHEN kind = 'caught' THEN 'c ' || fielder_involved_primary || ' b ' || bowler END AS dismissal
           FROM silver_deliveries WHERE match_no IS NOT NULL AND player_out <> 'N/A'""",
    ),
    "extras_by_innings": _with(
        SILVER_DELIVERIES,
        """SELECT source_file, team_batting AS team, any_value(season) AS season, any_value(match_no) AS match_no,
                  CAST(sum(extras_wide) AS BIGINT) AS wides, CAST(sum(extras_noball) AS BIGINT) AS noballs,
                  CAST(sum(extras_bye) AS BIGINT) AS byes, CAST(sum(extras_legbye) AS BIGINT) AS legbyes,
                  CAST(sum(extras_penalty) AS BIGINT) AS penalty,
                  CAST(sum(extras_wide + extras_noball + extras_bye + extras_legbye + extras_penalty) AS BIGINT) AS extras
           FROM silver_deliveries GROUP BY source_file, team_batting""",
    ),
    "over_progression": _with(
        SILVER_DELIVERIES,
        """SELECT source_file, team, over, runs, wickets,
                  CAST(sum(runs) OVER w AS BIGINT) AS cumulative_runs, CAST(sum(wickets) OVER w AS BIGINT) AS cumulative_wickets
           FROM (SELECT source_file, team_batting AS team, over, CAST(sum(team_runs) AS BIGINT) AS runs,
                        count(*) FILTER (WHERE player_out <> 'N/A') AS wickets
                 FROM silver_deliveries GROUP BY 1, 2, 3)
           WINDOW w AS (PARTITION BY source_file, team ORDER BY over ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
    ),
    "partnerships": _with(
        SILVER_DELIVERIES,
        """SELECT source_file, team, CAST(partnership_no AS INTEGER) AS partnership_no, batter_a, batter_b,
                  CAST(sum(team_runs) AS BIGINT) AS runs, count(*) FILTER (WHERE extras_wide = 0) AS balls
           FROM (SELECT *, sum(CASE WHEN prev_a IS NOT DISTINCT FROM batter_a AND prev_b IS NOT DISTINCT FROM batter_b
                                     AND rn > 1 THEN 0 ELSE 1 END) OVER (PARTITION BY source_file, team
                                     ORDER BY over, ball ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS partnership_no
                 FROM (SELECT source_file, team_batting AS team, over, ball, team_runs, extras_wide,
                              least(batter_on_strike, batter_non_strike) AS batter_a,
                              greatest(batter_on_strike, batter_non_strike) AS batter_b,
                              lag(least(batter_on_strike, batter_non_strike)) OVER p AS prev_a,
                              lag(greatest(batter_on_strike, batter_non_strike)) OVER p AS prev_b,
                              row_number() OVER p AS rn
                       FROM silver_deliveries
                       WINDOW p AS (PARTITION BY source_file, team_batting ORDER BY over, ball)))
           GROUP BY source_file, team, partnership_no, batter_a, batter_b""",
    ),
    "batting_career": _with(
        SILVER_DELIVERIES,
        """SELECT b.batter, b.innings, b.runs, b.balls, b.fours, b.sixes, coalesce(o.outs, 0) AS outs,
                  CASE WHEN b.balls = 0 THEN NULL ELSE CAST(b.runs AS DOUBLE) * 100 / b.balls END AS strike_rate
           FROM (SELECT batter_on_strike AS batter, count(DISTINCT (source_file, team_batting)) AS innings,
                        CAST(coalesce(sum(batter_on_strike_runs) FILTER (WHERE extras_wide = 0), 0) AS BIGINT) AS runs,
                        count(*) FILTER (WHERE extras_wide = 0) AS balls,
                        count(*) FILTER (WHERE batter_on_strike_runs = 4) AS fours,
                        count(*) FILTER (WHERE batter_on_strike_runs = 6) AS sixes
                 FROM silver_deliveries GROUP BY batter_on_strike) b
           LEFT JOIN (SELECT player_out, count(*) AS outs FROM silver_deliveries GROUP BY player_out) o
             ON o.player_out = b.batter""",
    ),
    "bowling_career": _with(
        SILVER_DELIVERIES,
        f"""SELECT bowler, count(DISTINCT source_file) AS matches,
                   count(*) FILTER (WHERE extras_wide = 0 AND extras_noball = 0) AS balls,
                   CAST(sum(batter_on_strike_runs + extras_wide + extras_noball) AS BIGINT) AS runs_conceded,
                   count(*) FILTER (WHERE kind IN {_KINDS}) AS wickets,
                   CAST(sum(batter_on_strike_runs + extras_wide + extras_noball) AS DOUBLE) * 6
                     / nullif(count(*) FILTER (WHERE extras_wide = 0 AND extras_noball = 0), 0) AS economy
            FROM silver_deliveries GROUP BY bowler""",
    ),
    "fielding_summary": _with(
        SILVER_DELIVERIES,
        """SELECT fielder,
                  count(*) FILTER (WHERE kind = 'caught' AND fielder_involved_primary = fielder) AS catches,
                  count(*) FILTER (WHERE kind = 'run out') AS run_outs,
                  count(*) FILTER (WHERE kind = 'stumped' AND fielder_involved_primary = fielder) AS stumpings,
                  count(*) FILTER (WHERE (fielder_involved_primary = fielder AND was_substitute_primary)
                                      OR (fielder_involved_secondary = fielder AND was_substitute_secondary)
                                      OR (fielder_involved_tertiary = fielder AND was_substitute_tertiary)) AS as_substitute
           FROM (SELECT DISTINCT ON (row_id, fielder) * FROM (
                   SELECT *, unnest([fielder_involved_primary, fielder_involved_secondary, fielder_involved_tertiary])
                             AS fielder
                   FROM (SELECT *, row_number() OVER () AS row_id FROM silver_deliveries WHERE player_out <> 'N/A'))
                 WHERE fielder IS NOT NULL AND fielder <> 'N/A')
           GROUP BY fielder""",
    ),
    "batter_vs_bowler": _with(
        SILVER_DELIVERIES,
        f"""SELECT batter_on_strike AS batter, bowler, count(*) FILTER (WHERE extras_wide = 0) AS balls,
                   CAST(coalesce(sum(batter_on_strike_runs) FILTER (WHERE extras_wide = 0), 0) AS BIGINT) AS runs,
                   count(*) FILTER (WHERE player_out = batter_on_strike AND kind IN {_KINDS}) AS dismissals
            FROM silver_deliveries GROUP BY batter_on_strike, bowler""",
    ),
    "top_scorers_by_season": _with(
        SILVER_DELIVERIES,
        """SELECT * FROM (
              SELECT season, batter, runs, CAST(rank() OVER (PARTITION BY season ORDER BY runs DESC) AS INTEGER) AS rank
              FROM (SELECT season, batter_on_strike AS batter, CAST(sum(batter_on_strike_runs) AS BIGINT) AS runs
                    FROM silver_deliveries WHERE extras_wide = 0 GROUP BY 1, 2))
           WHERE rank <= 10""",
    ),
    "highest_individual_scores": _with(
        SILVER_DELIVERIES,
        """SELECT * FROM (
              SELECT source_file, season, match_no, team, batter, runs, balls,
                     CAST(rank() OVER (ORDER BY runs DESC) AS INTEGER) AS rank
              FROM (SELECT source_file, any_value(season) AS season, any_value(match_no) AS match_no,
                           team_batting AS team, batter_on_strike AS batter,
                           CAST(sum(batter_on_strike_runs) AS BIGINT) AS runs, count(*) AS balls
                    FROM silver_deliveries WHERE extras_wide = 0 GROUP BY source_file, team_batting, batter_on_strike))
           WHERE rank <= 20""",
    ),
    "player_index": _with(
        SILVER_DELIVERIES,
        """SELECT player, CAST(min(season) AS INTEGER) AS first_season, CAST(max(season) AS INTEGER) AS last_season,
                  count(DISTINCT source_file) AS matches,
                  coalesce(list_sort(list(DISTINCT team_batting) FILTER (WHERE batting AND team_batting IS NOT NULL)),
                           []) AS batting_teams
           FROM (SELECT batter_on_strike AS player, true AS batting, season, source_file, team_batting FROM silver_deliveries
                 UNION ALL SELECT batter_non_strike, true, season, source_file, team_batting FROM silver_deliveries
                 UNION ALL SELECT bowler, false, season, source_file, team_batting FROM silver_deliveries)
           WHERE player IS NOT NULL AND player <> 'N/A'
           GROUP BY player""",
    ),
    "venue_scoring": _with(
        SILVER_DELIVERIES + "," + FINAL_MATCHES[len(DOCUMENTS) + 1:],
        """SELECT f.venue, count(*) AS innings, avg(i.runs) AS avg_runs, max(i.runs) AS max_runs
           FROM (SELECT source_file, team_batting, CAST(sum(team_runs) AS BIGINT) AS runs
                 FROM silver_deliveries GROUP BY 1, 2) i
           JOIN final_matches f ON f.source_file = i.source_file
           WHERE f.venue IS NOT NULL
           GROUP BY f.venue""",
    ),
})

_TOTALS = """SELECT season, match_no, team_batting AS team, CAST(sum(team_runs) AS BIGINT) AS runs_scored,
                    count(DISTINCT player_out) - 1 AS wicket, max(over) AS over
             FROM silver_deliveries WHERE match_no IS NOT NULL GROUP BY season, match_no, team_batting"""

_LAST_BALL = """SELECT season, match_no, team, ball FROM (
                  SELECT season, match_no, team_batting AS team,
                         CASE WHEN lag(extras_wide) OVER w >= 1 THEN ball - 1 ELSE ball END AS ball,
                         row_number() OVER (PARTITION BY season, match_no, team_batting
                                            ORDER BY over DESC, ball DESC, source_file DESC) AS from_end
                  FROM silver_deliveries WHERE match_no IS NOT NULL
                  WINDOW w AS (PARTITION BY season, match_no, team_batting ORDER BY over, ball, source_file))
                WHERE from_end = 1"""

QUERIES.update({
    "innings_summary": _with(
        SILVER_DELIVERIES,
        f"""SELECT t.season, t.match_no, t.team, t.runs_scored, t.wicket, t.over,
                   CAST(CASE WHEN b.ball >= 6 THEN 6 ELSE b.ball END AS INTEGER) AS ball,
                   format('{{:,.2f}}', round(CAST(t.runs_scored AS DOUBLE) / nullif(
                       CASE WHEN b.ball >= 6 THEN t.over + 1
                            ELSE TRY_CAST(CAST(t.over AS VARCHAR) || '.' || CAST(b.ball AS VARCHAR) AS DOUBLE) END, 0),
                       1)) AS run_rate
            FROM ({_TOTALS}) t LEFT JOIN ({_LAST_BALL}) b
              ON b.season = t.season AND b.match_no = t.match_no AND b.team IS NOT DISTINCT FROM t.team""",
    ),
    "batting_scorecard": _with(
        SILVER_DELIVERIES,
        """SELECT t.season, t.match_no, t.team, t.batter AS batsmen, coalesce(o.dismissal, 'not out') AS dismissal,
                  t.runs AS runs_scored, t.balls AS balls_faced,
                  format('{:,.2f}', CAST(t.runs AS DOUBLE) / t.balls * 100) AS strike_rate, b.fours, b.sixes
           FROM (SELECT season, match_no, team_batting AS team, batter_on_strike AS batter,
                        CAST(sum(batter_on_strike_runs) AS BIGINT) AS runs, count(*) AS balls
                 FROM silver_deliveries WHERE match_no IS NOT NULL AND extras_wide = 0
                 GROUP BY 1, 2, 3, 4) t
           LEFT JOIN (SELECT season, match_no, player_out AS batter,
                             CASE WHEN kind = 'run out' THEN 'run out (' || fielder_involved_primary || '/'
                                                             || fielder_involved_secondary || ')'
                                  WHEN kind = 'bowled' THEN 'b ' || bowler
                                  WHEN kind = 'caught' THEN 'c ' || fielder_involved_primary || ' b ' || bowler
                             END AS dismissal
                      FROM silver_deliveries WHERE match_no IS NOT NULL AND player_out <> 'N/A') o
             ON o.season = t.season AND o.match_no = t.match_no AND o.batter = t.batter
           LEFT JOIN (SELECT season, match_no, batter_on_strike AS batter,
                             count(*) FILTER (WHERE batter_on_strike_runs = 4) AS fours,
                             count(*) FILTER (WHERE batter_on_strike_runs = 6) AS sixes
                      FROM silver_deliveries WHERE match_no IS NOT NULL GROUP BY 1, 2, 3) b
             ON b.season = t.season AND b.match_no = t.match_no AND b.batter = t.batter""",
    ),
    "ball_by_ball": _with(SILVER_DELIVERIES, "SELECT * FROM silver_deliveries WHERE season = 1 AND match_no = 1"),
    "bowler_deliveries": _with(
        SILVER_DELIVERIES,
        """SELECT * FROM silver_deliveries
           WHERE season = 1 AND match_no = 1 AND extras_wide = 0
             AND bowler = (SELECT min(bowler) FROM silver_deliveries WHERE season = 1 AND match_no = 1)""",
    ),
})

# The Elo replay as a recursive CTE: one step per decided match in replay
# order, carrying every team's rating and match count in two maps.
QUERIES.update({
    "rebuild_season": _with(SILVER_MATCHES, "SELECT * FROM silver_matches WHERE season = 1"),
    "team_elo_ratings": "WITH RECURSIVE " + FINAL_MATCHES.strip() + """,
        games AS MATERIALIZED (
            SELECT CAST(row_number() OVER (ORDER BY match_date NULLS LAST, season NULLS LAST, match_no NULLS LAST)
                        AS INTEGER) AS step,
                   winning_team AS w, losing_team AS l
            FROM final_matches
            WHERE winning_team IS NOT NULL AND losing_team IS NOT NULL AND winning_team <> losing_team
              AND winning_team NOT IN ('match_abandoned', 'no_result')
              AND losing_team NOT IN ('match_abandoned', 'no_result')
        ),
        replay(step, ratings, counts) AS (
            SELECT 0, CAST(MAP {} AS MAP(VARCHAR, DOUBLE)), CAST(MAP {} AS MAP(VARCHAR, BIGINT))
            UNION ALL
            SELECT g.step,
                   map_concat(r.ratings, MAP {
                       g.w: coalesce(map_extract_value(r.ratings, g.w), 1500.0)
                            + 20 * (1 - 1 / (1 + pow(10, (coalesce(map_extract_value(r.ratings, g.l), 1500.0)
                                                       - coalesce(map_extract_value(r.ratings, g.w), 1500.0)) / 400))),
                       g.l: coalesce(map_extract_value(r.ratings, g.l), 1500.0)
                            - 20 * (1 - 1 / (1 + pow(10, (coalesce(map_extract_value(r.ratings, g.l), 1500.0)
                                                       - coalesce(map_extract_value(r.ratings, g.w), 1500.0)) / 400)))}),
                   map_concat(r.counts, MAP {
                       g.w: coalesce(map_extract_value(r.counts, g.w), 0) + 1,
                       g.l: coalesce(map_extract_value(r.counts, g.l), 0) + 1})
            FROM replay r JOIN games g ON g.step = r.step + 1
        ),
        last_state AS (SELECT * FROM replay WHERE step = (SELECT max(step) FROM replay))
        SELECT unnest(map_keys(ratings)) AS team, unnest(map_values(ratings)) AS rating,
               unnest(list_transform(map_keys(ratings), lambda k: map_extract_value(counts, k))) AS matches
        FROM last_state""",
})

# Once every landed row has arrived, each stream's table equals its batch job.
QUERIES.update({
    "ingest_matches_stream": QUERIES["ingest_matches"],
    "ingest_deliveries_stream": QUERIES["ingest_deliveries"],
    "season_points_stream": QUERIES["season_points"],
    "innings_totals_stream": QUERIES["innings_totals"],
})

QUERIES.update({
    "list_matches": _with(FINAL_MATCHES, "SELECT * FROM final_matches ORDER BY season, match_no"),
    "bowling_scorecard": _with(
        SILVER_DELIVERIES,
        f"""SELECT season, match_no, team, bowler,
                   CASE WHEN n < 24 THEN CAST(n // 6 AS VARCHAR) || '.' || CAST(n % 6 AS VARCHAR)
                        ELSE CAST(CAST(round(n / 6.0) AS BIGINT) AS VARCHAR) || '.0' END AS overs,
                   balls, runs_conceded, wickets,
                   CAST(runs_conceded AS DOUBLE) * 6 / nullif(balls, 0) AS economy
            FROM (SELECT season, match_no, team_batting AS team, bowler,
                         count(*) FILTER (WHERE extras_wide = 0) AS n,
                         count(*) FILTER (WHERE extras_wide = 0 AND extras_noball = 0) AS balls,
                         CAST(sum(batter_on_strike_runs + extras_wide + extras_noball) AS BIGINT) AS runs_conceded,
                         count(*) FILTER (WHERE kind IN {_KINDS}) AS wickets
                  FROM silver_deliveries WHERE match_no IS NOT NULL
                  GROUP BY season, match_no, team_batting, bowler)""",
    ),
})
