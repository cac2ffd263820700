"""Fields and changes of documents made up for the test, and of the stored archive."""

from __future__ import annotations

import datetime
import json

from crease.operators.document_values import document_fields, reupload_changes
from crease.plans import jobs

FIRST, LATER = datetime.datetime(2020, 1, 1), datetime.datetime(2021, 1, 1)
OLD = r"""{"info": {"city": "Köln", "dates": ["2020-01-01"], "overs": 20, "gone": null, "same": 1.0}, "innings": [], "flag": true, "n": 5}"""
NEW = """{'n': "5", "flag": 1, "innings": [{}], "info": {"same": 1, "overs": 2.5e1, "city": "Köln",
 "dates": ["2020-01-01", "2020-01-02"]}}"""


def _documents(spark):
    rows = [("7.json", FIRST, OLD), ("7-1.json", LATER, NEW), ("8-1.json", LATER, "{}"), ("9.json", FIRST, OLD), ("9-1.json", LATER, OLD)]
    return spark.createDataFrame(rows, "file_name string, modified timestamp, content string")


def test_changes_are_listed_by_place(spark):
    got = {tuple(r) for r in reupload_changes(_documents(spark)).collect()}
    assert got == {("7-1.json", "7.json", *x) for x in [
        ("info.dates[1]", None, "2020-01-02"), ("info.overs", "20", "25"), ("info.gone", "null", None),
        ("innings", "[]", None), ("innings[0]", None, "{}"), ("flag", "true", "1"), ("n", "5", "5"),
    ]}


def test_fields_are_counted_by_kind(spark):
    got = {(r.path, r.kind): tuple(r)[2:] for r in document_fields(_documents(spark)).collect()}
    assert got["info.dates[]", "text"] == (4, 5, FIRST, LATER)
    assert got["n", "number"] == (3, 3, FIRST, LATER) and got["n", "text"] == (1, 1, LATER, LATER)
    assert got["innings[]", "object"] == (1, 1, LATER, LATER) and got["info.gone", "null"][0] == 3
    assert len(got) == 13


def test_archive(spark, odd_folder):
    fields = {(r.path, r.kind): r for r in jobs.document_fields(spark, odd_folder).collect()}
    usable = jobs.ingest_matches(spark, odd_folder).count()
    assert fields["info", "object"].documents == fields["info", "object"].occurrences == usable
    changes = jobs.reupload_changes(spark, odd_folder).collect()
    assert changes and len({(r.source_file, r.place) for r in changes}) == len(changes)
    texts = {r.file_name: r.content for r in jobs.session_warehouse(spark, odd_folder).contents().collect()}
    for r in changes:
        if r.place == "meta.revision":
            revisions = [json.loads(texts[name])["meta"]["revision"] for name in (r.original_file, r.source_file)]
            assert [r.old_value, r.new_value] == list(map(str, revisions))
