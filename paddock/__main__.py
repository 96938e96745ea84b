"""Command line: ``python -m paddock <command> ...``.

Commands:

* ``report NAME ARCHIVE_DIR [--out PATH]`` runs one report over an archive
  folder and prints it (or writes it as Parquet to ``--out``).
* ``load MODE RAW_ROOT LAKE_ROOT DATE [DATE ...]`` loads dated drop folders
  into the cleaned layer (``full``, ``replace`` or ``upsert``).
* ``weekly RAW_ROOT LAKE_ROOT DATE [DATE ...]`` loads each drop in upsert mode
  and refreshes the presentation layer after each.
* ``stream RAW_ROOT LAKE_ROOT CHECKPOINT [--dataset NAME]`` loads every drop
  not yet loaded, then stops.
"""

from __future__ import annotations

import argparse
import sys

from . import reports
from .jobs import loads, weekly
from .lake import Lake
from .session import build_session
from .sources.drops import FileDrops
from .streaming import drops as streams


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paddock")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report")
    rep.add_argument("name")
    rep.add_argument("archive_dir")
    rep.add_argument("--out")
    load = sub.add_parser("load")
    load.add_argument("mode", choices=loads.MODES)
    load.add_argument("raw_root")
    load.add_argument("lake_root")
    load.add_argument("dates", nargs="+")
    week = sub.add_parser("weekly")
    week.add_argument("raw_root")
    week.add_argument("lake_root")
    week.add_argument("dates", nargs="+")
    week.add_argument("--mode", choices=("upsert", "replace"), default="upsert")
    stream = sub.add_parser("stream")
    stream.add_argument("raw_root")
    stream.add_argument("lake_root")
    stream.add_argument("checkpoint")
    stream.add_argument("--dataset", default="results")
    parser.add_argument("--data-source", default="weekly-feed")
    args = parser.parse_args(argv)
    if args.command == "load" and args.mode == "full" and len(args.dates) > 1:
        parser.error("a full load takes one date: it replaces everything loaded before")

    spark = build_session(args.master)
    if args.command == "report":
        df = getattr(reports, args.name)(spark, args.archive_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
            print("At most 50 rows are shown; --out writes them all.")
    elif args.command == "load":
        source = FileDrops(spark, args.raw_root, args.dates)
        lake = Lake(args.lake_root)
        if args.mode == "full":
            counts = loads.load_full(spark, lake, source, args.dates[0], args.data_source)
        else:
            counts = loads.load_all(spark, lake, source, args.data_source, args.mode)
        counts.show(truncate=False)
    elif args.command == "weekly":
        source = FileDrops(spark, args.raw_root, args.dates)
        weekly.refresh_presentation(spark, Lake(args.lake_root), source, args.data_source,
                                    mode=args.mode).show()
    elif args.command == "stream":
        path = streams.ingest_new_drops(spark, Lake(args.lake_root), args.raw_root, args.checkpoint,
                                        args.dataset, args.data_source)
        print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
