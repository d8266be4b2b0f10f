"""Command-line entry for scheduled runs, e.g.

    spark-submit --py-files saldo.zip -m saldo.jobs daily --tables /data/in --out /data/out --snapshot
    spark-submit ... -m saldo.jobs pseudonymise --tables /data/in --out /data/anon --salt-file /secrets/salt

The salt is read from a file so it never appears in process listings or logs.
"""

from __future__ import annotations

import argparse
import datetime as _dt

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="saldo.jobs")
    sub = p.add_subparsers(dest="job", required=True)
    daily = sub.add_parser("daily", help="audited daily collections run")
    daily.add_argument("--tables", required=True, help="folder with the source tables")
    daily.add_argument("--out", required=True, help="output folder")
    daily.add_argument("--cutoff", default="2022-01-01", help="first deed date in scope")
    daily.add_argument("--project", default=None, help="keep only this project")
    daily.add_argument("--as-of", default=None, help="as-of date (default: today, UTC)")
    daily.add_argument("--snapshot", action="store_true", help="replace the as-of day of the snapshot table")
    anon = sub.add_parser("pseudonymise", help="publish pseudonymised open receivables")
    anon.add_argument("--tables", required=True)
    anon.add_argument("--out", required=True)
    anon.add_argument("--salt-file", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"saldo-{args.job}").getOrCreate()
    if args.job == "daily":
        from saldo.plans.daily_run import run_daily_collections

        run_daily_collections(
            spark,
            args.tables,
            args.out,
            cutoff=_dt.date.fromisoformat(args.cutoff),
            project=args.project,
            as_of=args.as_of,
            snapshot=args.snapshot,
        )
    else:
        from saldo.plans.publish import publish_pseudonymised_receivables
        from saldo.sources.tables import SourceTables

        with open(args.salt_file, encoding="utf-8") as f:
            salt = f.read().strip()
        publish_pseudonymised_receivables(spark, SourceTables(spark, args.tables).cuotas_planas, args.out, salt)


if __name__ == "__main__":
    main()
