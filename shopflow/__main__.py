"""Command line: run one job over a folder of tables and show or write the result.

    python -m shopflow JOB TABLES_DIR [--param NAME=VALUE ...] [--output PATH]
                       [--format parquet|csv|json] [--master local[8]]

Parameters are passed to the job as keyword arguments (integers are converted, and
comma lists stay text: the jobs split them). Without --output the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from shopflow.plans import actions, ads, behaviour, sales, sessions, streams, users, words
from shopflow.session import build_session

MODULES = (actions, ads, behaviour, sales, sessions, streams, users, words)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            try:
                params = list(inspect.signature(fn).parameters)
            except (TypeError, ValueError):
                continue
            if params[:2] == ["spark", "tables_dir"]:
                found.setdefault(name, fn)
    return found


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shopflow")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables_dir")
    parser.add_argument("--param", action="append", default=[])
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(f"shopflow-{args.job}", master=args.master)
    params = dict(p.split("=", 1) for p in args.param)
    df = jobs()[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        df.write.mode("overwrite").format(args.format).save(args.output)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
