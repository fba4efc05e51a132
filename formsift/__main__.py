"""Command line: run the cleaning jobs on a folder of export tables.

    python -m formsift clean --root DATA --out OUT [--mode as_documented]
    python -m formsift land --root DATA --out OUT
    python -m formsift incremental --root DATA --state STATE [--files-per-run 16]

``DATA`` holds the tables as Parquet (checklists.parquet, hand_hygiene_rooms.parquet, ...).
Stateful steps write under ``spark.checkpoint.dir`` (``--checkpoint-dir`` sets it when
the cluster configuration does not).
"""

from __future__ import annotations

import argparse
import sys

from formsift.plans.incremental import IncrementalParentClean
from formsift.plans.pipeline import MODES, CleaningRun
from formsift.session import build_session
from formsift.sources.landing import write_landing
from formsift.sources.tables import Tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="formsift", description=__doc__.split("\n")[0])
    parser.add_argument("--master", default=None, help="Spark master (default: cluster's)")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints when spark.checkpoint.dir is unset")
    sub = parser.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean", help="audit, clean and publish the bundle")
    clean.add_argument("--root", required=True)
    clean.add_argument("--out", required=True)
    clean.add_argument("--mode", choices=MODES, default="as_coded")
    land = sub.add_parser("land", help="land exports with provenance and quarantine")
    land.add_argument("--root", required=True)
    land.add_argument("--out", required=True)
    inc = sub.add_parser("incremental", help="fold new export files into the cleaned table")
    inc.add_argument("--root", required=True)
    inc.add_argument("--state", required=True)
    inc.add_argument("--files-per-run", type=int, default=16)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get(
            "spark.checkpoint.dir", None):
        if not args.checkpoint_dir:
            parser.error("set spark.checkpoint.dir or pass --checkpoint-dir")
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    tables = Tables(spark, args.root)
    if args.command == "clean":
        version = CleaningRun(tables, args.mode).write(args.out)
        print(f"published {version} under {args.out}")
    elif args.command == "land":
        for name, path in write_landing(spark, args.root, args.out).items():
            print(f"{name}: {path}")
    else:
        job = IncrementalParentClean(spark, args.state, tables.facilities, tables.unit_codes)
        applied = job.apply(tables.checklists, args.files_per_run)
        print(f"applied {len(applied)} export files; current update {job.store.last_number()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
