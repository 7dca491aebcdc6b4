"""Run one job over a folder of input tables and print or save its result.

    python -m tidemark JOB TABLES_DIR [--out PATH] [--show N]
"""

from __future__ import annotations

import argparse
import logging

from tidemark.jobs import JOBS
from tidemark.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tidemark").setLevel(logging.INFO)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
