"""Command line: run one job over a tables folder and write or show its result.

    python -m loanlake monthly_backfill s3a://bucket/tables --output s3a://bucket/out/labels
    python -m loanlake credit_label_analysis /data/tables --show 30
    python -m loanlake gold_label_store /data/tables --date 2024-06-01 --dpd 60 --mob 6

Layer-writing jobs keep their layers under ``spark.checkpoint.dir``; ``--output`` writes the
job's returned rows as Parquet (replacing the folder).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from loanlake.params import LabelDefinition
from loanlake.plans import analysis, approx, batches, definitions, features, history, medallion, portfolio, quality, requests, risk, versions

MODULES = (medallion, analysis, portfolio, quality, definitions, batches, requests, approx, history, versions, features, risk)


def available_jobs() -> dict:
    """Public functions of the plan modules that take (spark, tables_dir) first and return rows."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame":
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and write or show its rows."""
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="loanlake", description="Run a loanlake job over a tables folder.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result rows as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--date", help="snapshot month of single-month jobs (YYYY-MM-DD)")
    parser.add_argument("--start", help="first day of the backfill range (YYYY-MM-DD)")
    parser.add_argument("--end", help="last day of the backfill range (YYYY-MM-DD)")
    parser.add_argument("--dpd", type=int, help="days-past-due threshold of the label")
    parser.add_argument("--mob", type=int, help="month on book of the label")
    args = parser.parse_args(argv)

    fn = jobs[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {k: v for k, v in (("date", args.date), ("start", args.start), ("end", args.end)) if v and k in accepted}
    if (args.dpd is not None or args.mob is not None) and "definition" in accepted:
        kwargs["definition"] = LabelDefinition(args.dpd if args.dpd is not None else 30, args.mob if args.mob is not None else 6)
    elif args.dpd is not None and "threshold" in accepted:
        kwargs["threshold"] = args.dpd

    spark = SparkSession.builder.appName(f"loanlake-{args.job}").getOrCreate()
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
