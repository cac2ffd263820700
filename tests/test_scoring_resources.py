"""Expected runs by position: the fit against an exhaustive one, and the counts against plain Python."""

from __future__ import annotations

import itertools
import json
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.operators.scores import completed_matches
from crease.operators.scoring_resources import monotone_means
from crease.plans import jobs
from crease.plans.warehouse import session_warehouse


def exhaustive_means(balls, wickets, deliveries, runs):
    """The highest value that a position's upper sets guarantee against all lower sets."""
    n = len(runs)
    above = [[balls[j] >= balls[i] and wickets[j] <= wickets[i] for j in range(n)] for i in range(n)]
    chosen = [set(c) for k in range(n + 1) for c in itertools.combinations(range(n), k)]
    upper = [u for u in chosen if all(j in u for i in u for j in range(n) if above[i][j])]
    lower = [set(range(n)) - u for u in upper]
    mean = lambda own: sum(runs[i] for i in own) / sum(deliveries[i] for i in own)
    return [max(min(mean(u & low) for low in lower if i in low) for u in upper if i in u) for i in range(n)]


@pytest.mark.parametrize("seed", range(40))
def test_fit_equals_an_exhaustive_one(seed):
    rng = np.random.default_rng(seed)
    cells = rng.permutation([(b, w) for b in range(118, 122) for w in range(3)])[: rng.integers(1, 9)]
    deliveries = rng.integers(1, 6, len(cells))
    runs = rng.integers(0, 12, len(cells)) * deliveries
    args = (cells[:, 0], cells[:, 1], deliveries, runs)
    assert monotone_means(*args) == pytest.approx(exhaustive_means(*(a.tolist() for a in args)))


def test_no_positions():
    assert len(monotone_means(*[np.empty(0, int)] * 4)) == 0


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_positions_equal_plain_python(spark, request, folder):
    folder = request.getfixturevalue(folder)
    warehouse = session_warehouse(spark, folder)
    matches = completed_matches(warehouse.documents(), warehouse.final_matches(), warehouse.corrections)
    texts = warehouse.contents().join(matches.select(F.col("source_file").alias("file_name")), "file_name", "left_semi")
    wanted = defaultdict(lambda: [0, 0])
    for (text,) in texts.select("content").collect():
        first = next(i for i in json.loads(text)["innings"] if not i.get("super_over"))
        balls = [d for over in first.get("overs", []) for d in over["deliveries"]]
        to_come, left, lost = sum(d["runs"]["total"] for d in balls), 120, 0
        for d in balls:
            wanted[left, lost][0] += 1
            wanted[left, lost][1] += to_come
            to_come -= d["runs"]["total"]
            left -= not {"wides", "noballs"} & set(d.get("extras") or {})
            lost += sum(w["kind"] != "retired hurt" for w in d.get("wickets") or [])
    cells = np.array([[*position, *sums] for position, sums in wanted.items()])
    fitted = dict(zip(wanted, monotone_means(*cells.T).tolist(), strict=True))
    got = {(r.balls_left, r.wickets_lost): r for r in jobs.scoring_resources(spark, folder).collect()}
    assert {p: r.deliveries for p, r in got.items()} == {p: n for p, (n, _) in wanted.items()}
    for position, r in got.items():
        assert r.runs_to_come == pytest.approx(fitted[position])
        assert r.share == pytest.approx(fitted[position] / fitted[120, 0])
