"""Command line: run one job over a data folder and show or save its result.

    python -m encore JOB DATA_DIR [--out PATH] [--master URL] [--show N]
    spark-submit --py-files encore.zip -m encore ...   (or any launcher that runs the module)

Jobs are the functions of `encore.plans`, e.g. `compute_ratings`, `als_recommend`,
`stream_refresh`; for `rate_play_folder` DATA_DIR is a folder of play files. Without `--out`
the first rows are shown; with it the result is written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect

from encore.plans import backtest, discovery, erasure, feedback, ingest, insights, models, ratings, rebuild, scoring, serving, splits, store

MODULES = (ingest, ratings, feedback, splits, scoring, models, store, serving, discovery, rebuild, insights,
           backtest, erasure)
STREAMING_SOURCES = {"requests_stream"}  # returns an unstarted stream, not a result


def jobs() -> dict:
    """Every public job function `(spark, data_dir, ...) -> DataFrame` of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith("_") and not name.endswith("_df")
                    and list(sig.parameters)[:2] in (["spark", "data_dir"], ["spark", "folder"]) and sig.return_annotation == "DataFrame"
                    and name not in STREAMING_SOURCES):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="encore", description="Run one recommender job over a data folder.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the launcher's")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    from encore.session import build_session

    spark = build_session(args.master, app_name=f"encore-{args.job}")
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
