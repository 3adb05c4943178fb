"""Run one job from the shell: ``python -m cellarlens JOB DATA_DIR [--rows N]``."""

from __future__ import annotations

import argparse

from cellarlens.jobs import JOBS
from cellarlens.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="cellarlens", description=__doc__)
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if not args.data_dir:
        parser.error("data_dir is required")
    spark = build_session(args.master)
    JOBS[args.job](spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
