"""Command line: ``python -m cleanmart <job> <data_dir> [--conf key=value ...]``.

``refresh`` rebuilds the whole warehouse for ``data_dir`` and prints the stored row counts; any
other name runs that job from ``cleanmart.jobs`` and prints its rows.  The exit status is 1 if the rows
grade checks and one of them is an error, carry an exit status of their own that is not 0, or list an unresolved issue that is
an error.
"""

from __future__ import annotations

import argparse

from cleanmart import jobs
from cleanmart.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cleanmart")
    parser.add_argument("job", help="'refresh' or the name of a job in cleanmart.jobs")
    parser.add_argument("data_dir", help="folder holding the raw tables as Parquet")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    args = parser.parse_args(argv)
    conf = dict(kv.split("=", 1) for kv in args.conf)
    master = conf.pop("spark.master", None)
    spark = build_session(master, app_name=f"cleanmart-{args.job}", **conf)
    for key, value in conf.items():
        if key.startswith("cleanmart."):
            spark.conf.set(key, value)
    name = "refresh_warehouse" if args.job == "refresh" else args.job
    df = getattr(jobs, name)(spark, args.data_dir)
    rows = df.collect()
    for row in rows:
        print(*row, sep="\t")
    spark.stop()
    if "exit_status" in df.columns:
        return max((row["exit_status"] for row in rows), default=0)
    if {"resolved_at", "severity"} <= set(df.columns):
        return int(any(row["resolved_at"] is None and row["severity"] == "error" for row in rows))
    return int({"check_name", "status"} <= set(df.columns) and any(row["status"] == "error" for row in rows))


if __name__ == "__main__":
    raise SystemExit(main())
