"""Run one job from the command line (for example under spark-submit).

    python -m relworks plans.feeds.subscription_feed_top10 /data/site --out /data/feeds
    spark-submit --master yarn -m relworks ...   (or: spark-submit relworks/__main__.py ...)

The job is named by its module path below ``relworks`` and its function; it is called
with the session and the folder holding the tables, plus ``--param key=value`` keyword
arguments. The result is written as Parquet to the new location ``--out`` (``--overwrite`` to
replace one) or, without it, shown.
"""

from __future__ import annotations

import argparse
import importlib
import json

from relworks.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="relworks", description="Run a relworks job.")
    parser.add_argument("job", help="module.function below relworks, e.g. plans.feeds.subscription_feed_top10")
    parser.add_argument("base", help="folder holding the tables ({name}.parquet)")
    parser.add_argument("--out", help="write the result here as Parquet (a new location)")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing --out location")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--param", action="append", default=[], help="key=value keyword argument (JSON value)")
    args = parser.parse_args(argv)

    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"relworks.{module}"), name)
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        try:
            params[key] = json.loads(value)
        except json.JSONDecodeError:
            params[key] = value
    spark = build_session(app_name=f"relworks {args.job}")
    result = job(spark, args.base, **params)
    if args.out:
        mode = "overwrite" if args.overwrite else "errorifexists"
        result.write.mode(mode).option("compression", "zstd").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
