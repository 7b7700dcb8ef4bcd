"""Run one job from the command line.

    python -m ridegrid JOB DATA_DIR [--param NAME=VALUE ...] [--out PATH] [--show N]

JOB is any function of ``ridegrid.plans.folder_jobs`` (for example
``daily_summary`` or ``alert_dashboard``). The result is written as Parquet
to ``--out`` or printed (``--show`` rows, 20 by default).
"""

from __future__ import annotations

import argparse
import inspect

from ridegrid.plans import folder_jobs
from ridegrid.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(folder_jobs).items()
                  if inspect.isfunction(f) and f.__module__ == folder_jobs.__name__
                  and not n.startswith("_") and n != "seeded_store")


def _value(text: str):
    """Command-line values: true/false, integers, comma-separated numbers, anything else as text."""
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    try:
        return tuple(map(float, text.split(","))) if "," in text else int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ridegrid", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    params = {k: _value(v) for k, v in (p.split("=", 1) for p in args.param)}
    spark = build_session(args.master)
    result = getattr(folder_jobs, args.job)(spark, args.data_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
