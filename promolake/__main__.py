"""Command line: run one job over a folder of source tables, or a refresh.

    python -m promolake --list
    python -m promolake weekday_weekend_sales /data/stores --output /data/out/aggregate
    python -m promolake full-refresh /data/stores --zones s3a://bucket/zones --database promotions
    python -m promolake incremental-refresh /data/stores --zones s3a://bucket/zones --database promotions \\
        --saved-marks /data/stores/load_marks.parquet --deltas
    python -m promolake undo-last-load /data/stores --zones s3a://bucket/zones --database promotions
    spark-submit --py-files promolake.zip promolake/__main__.py best_promotion_overall /data/stores

Without ``--output`` a job's first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from promolake import jobs
from promolake.plans import ingest, refresh
from promolake.sources.marks import saved_marks_as_text
from promolake.sources.rawzone import RawZone
from promolake.sources.tables import FileSources

#: Commands that work on the zones of earlier runs.
ON_ZONES = {
    "full-refresh": "Snapshot the sources and rebuild every zone and report.",
    "incremental-refresh": "Load rows newer than the marks and refresh if anything is unpublished.",
    "undo-last-load": "Take back the latest incremental load and republish what stood before it.",
    "repair-raw-zone": "Make the raw zone equal the sources again, copy for copy.",
    "expire-superseded": "Free the storage of raw batches and aggregate versions that newer ones replace.",
}


def available_jobs() -> dict:
    return {
        name[: -len("_job")]: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if name.endswith("_job") and fn.__module__ == jobs.__name__
    }


def main(argv=None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="promolake", description="Run a promolake job or refresh.")
    parser.add_argument("job", nargs="?", choices=sorted(registry) + list(ON_ZONES))
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write a job's result here as Parquet instead of printing it")
    parser.add_argument("--zones", help="root folder of the raw, cleansed, curated and state zones (refreshes)")
    parser.add_argument("--database", default="promolake", help="warehouse database for published tables")
    parser.add_argument("--saved-marks", help="Parquet table of (table_name, mark) for a zone not loaded yet")
    parser.add_argument("--deltas", action="store_true", help="incremental refresh applies new batches only")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        for name, what in ON_ZONES.items():
            print(f"{name}: {what}")
        return
    if not args.source_dir:
        parser.error("source_dir is required")
    spark = SparkSession.builder.appName(f"promolake-{args.job}").getOrCreate()
    if args.job in ON_ZONES:
        if not args.zones:
            parser.error(f"--zones is required for {args.job}")
        sources = FileSources(spark, args.source_dir)
        zones = refresh.Zones.under(args.zones, args.database)
        if args.job == "full-refresh":
            result = refresh.full_refresh(spark, sources, zones)
        elif args.job == "undo-last-load":
            result = refresh.undo_last_load(spark, zones)
        elif args.job == "repair-raw-zone":
            result = ingest.repair_raw_zone(spark, sources, RawZone(spark, zones.raw))
        elif args.job == "expire-superseded":
            result = refresh.expire_superseded(spark, zones)
        else:
            marks = saved_marks_as_text(spark.read.parquet(args.saved_marks)) if args.saved_marks else None
            result = refresh.incremental_refresh(spark, sources, zones, marks, rescan=not args.deltas)
    else:
        result = registry[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
