"""Reading a folder of raw JSON match files (documents made up for the test)."""

from __future__ import annotations

import json
import os
import tempfile

from crease.operators import ingest
from crease.sources.landed import current_documents, landed_files_from_folder, read_documents


def _doc(n, venue):
    return {"meta": {"revision": 1},
            "info": {"dates": ["2015-04-0%d" % n], "teams": ["Alpha", "Beta"], "venue": venue,
                     "event": {"match_number": n}, "outcome": {"winner": "Beta", "by": {"wickets": 4}}},
            "innings": [{"team": "Alpha", "overs": [{"over": 0, "deliveries": [
                {"batter": "A", "bowler": "B", "non_striker": "C", "runs": {"batter": 1, "extras": 0, "total": 1}}]}]}]}


def test_folder_reads_match_the_landed_table_route(spark):
    folder = tempfile.mkdtemp(prefix="json-", dir="/tmp")
    for n in (1, 2, 3):
        with open(os.path.join(folder, f"{n}.json"), "w", encoding="utf-8") as f:
            json.dump(_doc(n, "Grönvik Park"), f, indent=2)
    with open(os.path.join(folder, "README.txt"), "w") as f:
        f.write("not a match")
    landed = landed_files_from_folder(spark, folder)
    assert sorted(r.file_name for r in landed.collect()) == ["1.json", "2.json", "3.json"]
    via_table = ingest.ingest_matches(current_documents(landed))
    rows = sorted(via_table.select("source_file", "match", "venue", "winner", "loser", "season").collect())
    assert rows == [(f"{n}.json", n, "Grönvik Park", "Beta", "Alpha", 8) for n in (1, 2, 3)]
    direct = read_documents(spark, folder)
    assert sorted(r.source_file for r in direct.collect()) == ["1.json", "2.json", "3.json"]
    assert sorted(r.info.venue for r in direct.collect()) == ["Grönvik Park"] * 3
