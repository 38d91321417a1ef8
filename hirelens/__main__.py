"""Command line: ``python -m hirelens publish NAME --tables ROOT --out PATH``
rebuilds a stored report; ``python -m hirelens show NAME --tables ROOT``
prints a few rows of any report; ``python -m hirelens list`` names them;
``python -m hirelens stream funnel|ledger --source DIR --out PATH --checkpoint DIR``
keeps an incremental report current."""

from __future__ import annotations

import argparse
import inspect

from hirelens import jobs
from hirelens.publish import STORED, build, publish
from hirelens.session import build_session
from hirelens.streaming.incremental import run_stream


def report_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_")
                  and f.__module__ == jobs.__name__)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="hirelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    for cmd in ("publish", "show"):
        p = sub.add_parser(cmd)
        p.add_argument("name")
        p.add_argument("--tables", required=True, help="folder with one <table>.parquet per table")
        p.add_argument("--as-of", default=None, help="run date, YYYY-MM-DD (default: today)")
        p.add_argument("--master", default=None)
        if cmd == "publish":
            p.add_argument("--out", required=True)
            p.add_argument("--partitions", type=int, default=None)
        else:
            p.add_argument("--rows", type=int, default=20)
    st = sub.add_parser("stream")
    st.add_argument("report", choices=["funnel", "ledger"])
    st.add_argument("--source", required=True, help="folder receiving new Parquet files")
    st.add_argument("--tables", default=None, help="folder with submission.parquet (funnel)")
    st.add_argument("--out", required=True)
    st.add_argument("--checkpoint", required=True, help="shared folder for offsets and state")
    st.add_argument("--once", action="store_true", help="process what is there, then stop")
    st.add_argument("--every", default="1 minute", help="trigger interval")
    st.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in report_names():
            print(("* " if name in STORED else "  ") + name)
        return 0
    spark = build_session(master=args.master)
    if args.command == "stream":
        query = run_stream(spark, args.report, args.source, args.out, args.checkpoint,
                           submission_root=args.tables, once=args.once, processing_time=args.every)
        query.awaitTermination()
        return 0
    if args.command == "publish":
        print(publish(spark, args.name, args.tables, args.out, args.as_of, args.partitions))
    else:
        build(spark, args.name, args.tables, args.as_of).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
