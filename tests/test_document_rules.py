"""Extraction and cleaning rules on small documents built by the tests.

Every document, name and person below is made up for the tests.
"""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from crease.functions.columns import overs_text, short_venue
from crease.operators import ingest, innings
from crease.sources.landed import current_documents, latest_versions, parse_documents
from crease.sources.schema import LANDED_FILE

T0 = datetime.datetime(2020, 1, 1, 12, 0, 0)


def delivery(batter, bowler, runs=0, extras=None, wickets=None, non_striker="NS"):
    d = {"batter": batter, "bowler": bowler, "non_striker": non_striker,
         "runs": {"batter": runs, "extras": sum((extras or {}).values()), "total": runs + sum((extras or {}).values())}}
    if extras:
        d["extras"] = extras
    if wickets is not None:
        d["wickets"] = wickets
    return d


def document(**info_overrides):
    info = {
        "city": "Testville",
        "venue": "Test Ground, Testville",
        "dates": ["2010-04-01"],
        "event": {"name": "Test League", "match_number": 7},
        "officials": {"umpires": ["U One", "U Two"], "tv_umpires": ["U Three"],
                      "reserve_umpires": ["U Four"], "match_referees": ["R One"]},
        "outcome": {"winner": "Alpha", "by": {"runs": 12}},
        "player_of_match": ["P Star"],
        "teams": ["Alpha", "Beta"],
        "toss": {"winner": "Beta", "decision": "field"},
    }
    info.update(info_overrides)
    return {"meta": {"data_version": "1.0.0", "revision": 1}, "info": info, "innings": []}


def landed(spark, rows):
    return spark.createDataFrame(rows, LANDED_FILE)


def bronze_row(spark, doc, name="1.json"):
    files = landed(spark, [(name, T0, json.dumps(doc))])
    rows = ingest.ingest_matches(current_documents(files)).collect()
    assert len(rows) == 1
    return rows[0]


def test_plain_document(spark):
    r = bronze_row(spark, document())
    assert (r.season, r.match, r.revision) == (3, 7, 1)
    assert (r.team_1, r.team_2) == ("Beta", "Alpha")
    assert (r.winner, r.loser, r.tie) == ("Alpha", "Beta", None)
    assert (r.outcome_by_runs, r.outcome_by_wickets) == (12, 0)
    assert (r.umpire_1, r.umpire_2, r.umpire_3, r.reserve_umpire, r.match_referee) == (
        "U One", "U Two", "U Three", "U Four", "R One")
    assert (r.player_of_match, r.date, r.venue, r.city) == ("P Star", "2010-04-01", "Test Ground, Testville", "Testville")


def test_three_teams_and_tie_on_eliminator(spark):
    r = bronze_row(spark, document(teams=["Alpha", "Beta", "Gamma"],
                                   outcome={"result": "tie", "eliminator": "Beta"}))
    assert (r.team_1, r.team_2) == (None, None)
    assert (r.winner, r.loser, r.tie) == ("Beta", "Alpha", "tie")
    assert (r.outcome_by_runs, r.outcome_by_wickets) == (None, None)


def test_no_result(spark):
    doc = document(outcome={"result": "no result"})
    del doc["info"]["player_of_match"]
    r = bronze_row(spark, doc)
    assert (r.winner, r.loser, r.tie, r.player_of_match) == ("no_result", "no_result", "no_result", "no_result")


def test_winner_not_listed_and_missing_teams(spark):
    r = bronze_row(spark, document(outcome={"winner": "Omega", "by": {"wickets": 3}}))
    assert (r.winner, r.loser, r.outcome_by_runs, r.outcome_by_wickets) == ("Omega", None, 0, 3)
    doc = document()
    del doc["info"]["teams"]
    r = bronze_row(spark, doc)
    assert (r.winner, r.loser, r.team_1) == (None, None, None)


@pytest.mark.parametrize(
    "number, expected", [("", None), ("12", 12), (None, None), (12, 12)]
)
def test_match_number_forms(spark, number, expected):
    event = {"name": "Test League"} if number is None else {"name": "Test League", "match_number": number}
    assert bronze_row(spark, document(event=event)).match == expected


@pytest.mark.parametrize("dates, season", [(["2031-01-01"], None), (["2008-05-01", "2008-05-02"], 1), ([], None)])
def test_seasons_from_dates(spark, dates, season):
    assert bronze_row(spark, document(dates=dates)).season == season


def test_empty_string_in_a_number_keeps_the_rest(spark):
    doc = document()
    doc["meta"]["revision"] = ""
    r = bronze_row(spark, doc)
    assert (r.revision, r.winner, r.match) == (None, "Alpha", 7)


def test_multiline_and_escaped_text(spark):
    text = json.dumps(document(venue="Café Park"), indent=2, ensure_ascii=True)
    assert "\\u00e9" in text and "\n" in text
    r = bronze_row(spark, json.loads(text), name="2.json")
    assert r.venue == "Café Park"


def test_versions_and_quarantine(spark):
    good = json.dumps(document())
    newer = json.dumps(document(venue="Other Ground"))
    truncated = good[: len(good) // 2]  # deliberately cut short for the test
    rows = [
        ("a.json", T0, good),
        ("a.json", T0 + datetime.timedelta(days=3), newer),
        ("b.json", T0, "~~~"),  # "~" sorts after "{", so this text counts
        ("b.json", T0, good),
        ("c.json", T0, truncated),
        ("d.json", T0, ""),
        ("README.txt", T0, "notes"),
        ("README.txt", T0, "notes"),
        ("e.json", T0, json.dumps(document(teams=["Solo"], dates=["1999-01-01"], event={}))),
        ("f.json", T0, "[1, 2]"),
    ]
    files = landed(spark, rows)
    latest = {r.file_name: r.content for r in latest_versions(files).collect()}
    assert latest["a.json"] == newer and latest["b.json"] == "~~~"
    docs = parse_documents(latest_versions(files.where(F.col("file_name").endswith(".json"))))
    found = {(r.source_file, r.reason) for r in ingest.validate_documents(latest_versions(files), docs).collect()}
    assert found == {
        ("b.json", "unparseable"),
        ("c.json", "unparseable"),
        ("d.json", "unparseable"),
        ("f.json", "unparseable"),
        ("README.txt", "not_json_name"),
        ("e.json", "no_season"),
        ("e.json", "team_count"),
        ("e.json", "no_match_number"),
    }
    venues = {r.source_file: r.venue for r in ingest.ingest_matches(docs).collect()}
    assert venues == {"a.json": "Other Ground", "e.json": "Test Ground, Testville"}


def test_only_whole_objects_are_documents(spark):
    good = ['{}', ' {"a": 1}', '\n{"a": [1, {"b": "]"}]}\n', '{"a": "}"}', '{"a": "[,0]"}', '{"a": {}, "b": []}', '{"é": "\\u00e9"}', '\t{"a": null}']
    bad = [
        "", " ", "{", "}", "[]", "[{}]", "{}{}", "{} {}", "{},{}", "{}]", "{}] trailing junk", "{}],[{}", "{} trailing", '{"a": 1', '{"a": 1}}', '{"a": 1},',
        '{"a": }', "{'a': 1", '{"a" 1}', "null", "1", '"{}"', "true", ",{}", "{},", "{}]]", "{}] [", '{"a": [1, 2}', '{"a": 1]}', '{"a": "b}', "junk {}",
        '[{"a": 1}', '{"a": 1}\n]', "{}],0", "{},0", "{},0]",
    ]
    files = spark.createDataFrame([(f"{i}.json", T0, text) for i, text in enumerate(good + bad)], LANDED_FILE)
    parsed = {int(r.source_file[:-5]) for r in parse_documents(files).where("parsed").collect()}
    assert parsed == set(range(len(good))), [(good + bad)[i] for i in parsed ^ set(range(len(good)))]


def test_deliveries_unnest_wickets_and_fielders(spark):
    doc = document()
    fielders = [{"name": f"F{i}", "substitute": i == 2} for i in range(1, 5)]
    doc["innings"] = [
        {"team": "Alpha", "overs": [{"over": 0, "deliveries": [
            delivery("A1", "B1", 4),
            delivery("A1", "B1", 0, extras={"wides": 1}),
            delivery("A1", "B1", 0, wickets=[
                {"player_out": "A1", "kind": "run out", "fielders": fielders},
                {"player_out": "NS", "kind": "retired out"},
            ]),
        ]}]},
        {"team": "Beta", "overs": []},
    ]
    files = landed(spark, [("9.json", T0, json.dumps(doc))])
    rows = ingest.ingest_deliveries(current_documents(files)).orderBy("delivery_pos", "wicket_pos").collect()
    assert [(r.delivery_pos, r.wicket_pos) for r in rows] == [(0, None), (1, None), (2, 0), (2, 1)]
    assert rows[1].wides == 1 and rows[0].wides is None and rows[0].batter == 4
    w = rows[2]
    assert (w.kind, w.player_out, w.fielders_1, w.fielders_2, w.fielders_3) == ("run out", "A1", "F1", "F2", "F3")
    assert (w.was_substitute_1, w.was_substitute_2, w.was_substitute_3) == (False, True, False)
    assert rows[3].fielders_1 is None and rows[3].kind == "retired out"


def test_venue_shortening_rules(spark):
    df = spark.createDataFrame(
        [("Harbour Oval, Port Town",), ("Kings Stadium",), ("Kings Stadium North End",), ("Queens Oval",), (None,)],
        "venue string",
    )
    got = [r[0] for r in df.select(short_venue(F.col("venue"))).collect()]
    assert got == ["Harbour Oval", "Kings Stadium", "Kings Stadium", "Queens Oval Stadium", None]


def test_overs_text_examples(spark):
    df = spark.createDataFrame([(n,) for n in (5, 6, 7, 23, 24, 26, 27)], "n long")
    got = [r[0] for r in df.select(overs_text(F.col("n"))).collect()]
    assert got == ["0.5", "1.0", "1.1", "3.5", "4.0", "4.0", "5.0"]


def test_run_rate_text(spark):
    rows = [
        # season, date, match, over, ball, team, runs, wide
        (1, 1, 0, 1, "Alpha", 10, 0),
        (1, 1, 1, 1, "Alpha", 5, 0),
        (1, 1, 1, 2, "Alpha", 2, 0),
    ]
    cols = "season int, match_no int, over int, ball int, team_batting string, team_runs long, extras_wide int"
    d = spark.createDataFrame(rows, cols).withColumns(
        {"player_out": F.lit("N/A"), "source_file": F.lit("x.json")}
    )
    r = innings.innings_summary(d).collect()[0]
    assert (r.runs_scored, r.wicket, r.over, r.ball, r.run_rate) == (17, 0, 1, 2, "14.20")
