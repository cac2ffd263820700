"""Run one job over an archive folder from the command line.

    python -m crease season_points /path/to/archive --show 20
    python -m crease batting_scorecard /path/to/archive --output /lake/out/scorecards
    python -m crease ball_by_ball /path/to/archive --season 3 --match-no 12

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, memory, ``spark.checkpoint.dir``) are taken from
``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from crease.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crease", description="Run one league-archive job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding match_files.parquet and the correction tables")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--season", type=int, help="season, for jobs that take one (ball_by_ball, rebuild_season, ...)")
    parser.add_argument("--match-no", type=int, dest="match_no", help="match number, for single-match jobs")
    parser.add_argument("--bowler", help="bowler name, for bowler_deliveries")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job)
    accepted = inspect.signature(job).parameters
    options = {
        name: getattr(args, name)
        for name in ("season", "match_no", "bowler")
        if getattr(args, name) is not None and name in accepted
    }
    spark = SparkSession.builder.appName(f"crease-{args.job}").getOrCreate()
    result = job(spark, args.folder, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
