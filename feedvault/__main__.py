"""Run one job from the command line.

    python -m feedvault JOB FEED_FOLDER [--out FOLDER] [--show N]

JOB is any job in ``feedvault.jobs`` taking (spark, feed folder), e.g. ``refresh_feed``,
``check_feed`` or ``datasheets_by_faction``.  With ``--out`` the result is written as
Parquet to a folder that must not exist yet; otherwise its first rows are shown.  The
session comes from ``spark-submit`` settings; ``spark.checkpoint.dir`` names the shared
folder that holds the stores.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from feedvault import jobs


def runnable() -> dict[str, object]:
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or inspect.isclass(fn):
            continue
        try:
            sig = inspect.signature(fn)
        except (TypeError, ValueError):
            continue
        params = list(sig.parameters)
        returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
        if returns_frame and params[:2] in (["spark", "feed_dir"], ["spark", "data_dir"]):
            out[name] = fn
    return out


def main() -> None:
    found = runnable()
    parser = argparse.ArgumentParser(prog="python -m feedvault", description="Run one feedvault job.")
    parser.add_argument("job", choices=sorted(found))
    parser.add_argument("feed_folder")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"feedvault {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = found[args.job](spark, args.feed_folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
