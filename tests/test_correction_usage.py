"""Uses of each correction, worked out by hand."""

from __future__ import annotations

from crease.operators import clean
from crease.operators.correction_usage import correction_usage
from crease.operators.ingest import BRONZE_MATCH_COLUMNS
from crease.sources.tables import Corrections

STORED = {
    "excluded_sources": ("kind string, season int, source_file string, match_number int",
                         [("file", 1, "twice.json", None), ("match", 1, None, 7), ("match", 2, None, 7)]),
    "abandoned_fixtures": ("season int, source_number int, match_date string, city string, venue string, team_1 string, team_2 string",
                           [(1, 90, "2008-05-01", None, "Old Field", "Reds", "Blues")]),
    "venue_city_fixes": ("season int, venue string, city string", [(1, "Old Field", "Elmham"), (2, "Old Field", "Elmham")]),
    "date_fixes": ("season int, from_date string, to_date string", [(1, "2008-05-01", "2008-05-02"), (1, "2008-06-01", "2008-06-01")]),
    "playoff_numbers": ("season int, match_date string, match_number int", [(1, "2008-06-01", 57), (1, "2008-06-02", 58)]),
    "name_aliases": ("rule_order int, target string, pattern string, replacement string",
                     [(1, "team", "^Red$", "Reds"), (2, "team", "Reds", "Reds"), (3, "team", "Reds", "Scarlets"), (4, "city", "Reds", "x")]),
}


def test_uses_by_hand(spark):
    stored = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in STORED.items()}
    corrections = Corrections.from_frames(stored)
    matches = [  # file, season, match, city, venue, team_1, team_2, date
        ("twice.json", 1, 7, "Elmham", "Old Field", "Red", "Blues", "2008-04-01"),  # excluded by two rows
        ("a.json", 1, 1, None, "Old Field", "Red", "Blues", "2008-05-01"),
        ("b.json", 1, None, "Elmham", "Old Field", "Greens", "Blues", "2008-06-01"),
        ("c.json", None, None, None, "Old Field", "Red", None, None),  # no season: not cleaned at all
    ]
    given = spark.createDataFrame(matches, "source_file string, season int, match int, city string, venue string, team_1 string, team_2 string, date string")
    whole = clean.abandoned_rows(corrections.abandoned_fixtures).limit(0).unionByName(given, allowMissingColumns=True)
    bronze = whole.select(*BRONZE_MATCH_COLUMNS)
    rows = correction_usage(bronze, clean.clean_matches(bronze, corrections), corrections, stored)
    assert {(r.correction, r.season, r.rule): r.uses for r in rows.collect()} == {
        ("excluded_sources", 1, "twice.json"): 1, ("excluded_sources", 1, "7"): 1, ("excluded_sources", 2, "7"): 0,
        ("venue_city_fixes", 1, "Old Field"): 2, ("venue_city_fixes", 2, "Old Field"): 0,  # a.json and the abandoned fixture
        ("date_fixes", 1, "2008-05-01"): 2, ("date_fixes", 1, "2008-06-01"): 0,
        ("playoff_numbers", 1, "2008-06-01"): 1, ("playoff_numbers", 1, "2008-06-02"): 0,
        ("name_aliases", None, "1"): 1, ("name_aliases", None, "2"): 0,
        ("name_aliases", None, "3"): 2, ("name_aliases", None, "4"): 0,
    }
