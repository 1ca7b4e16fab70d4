"""Run one named job over a data folder and write its result as Parquet.

    python -m marquee.plans.run recommend_content --data-dir /data/ratings-2024 \\
        --out /shared/out/recommend_content

Job names are the functions of :mod:`marquee.plans.queries` (``--list``
prints them). The command exits with status 1 on any error.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from marquee.plans import batch, queries


def job_names() -> list[str]:
    """Public functions of ``queries`` that take ``(spark, data_dir)``."""
    names = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(description="Run a named job and write its result as Parquet.")
    p.add_argument("job", nargs="?")
    p.add_argument("--data-dir")
    p.add_argument("--out")
    p.add_argument("--list", action="store_true", help="print the job names and exit")
    args = p.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir or not args.out:
        print("give a job from --list, --data-dir and --out", file=sys.stderr)
        return 1
    existing = SparkSession.getActiveSession()
    if existing is None:
        builder = SparkSession.builder.appName(f"marquee-{args.job}")
        for key, value in batch.SCALE_SETTINGS.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    else:
        spark = existing
    try:
        getattr(queries, args.job)(spark, args.data_dir).write.mode("overwrite").parquet(args.out)
        return 0
    except Exception as exc:
        print(f"job {args.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if existing is None:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
