"""Run one screening job and write its result.

    python -m cardscreen JOB DATA_DIR OUTPUT [--as-of DATE] [--format parquet]

JOB is a job name such as ``score_transactions`` or ``stream_score``. The
result is written to OUTPUT, which must not exist yet. The session is built
with the package's defaults (see ``cardscreen.session``).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardscreen.plans import cards, checkouts, models, outputs, replay, transactions
from cardscreen.session import build_session
from cardscreen.streaming import jobs as streams

JOB_MODULES = (transactions, cards, checkouts, outputs, replay, models, streams)


def find_job(name: str) -> Callable[..., DataFrame]:
    """The job function called ``name`` in the plan and stream modules."""
    if not name.startswith("_"):
        for module in JOB_MODULES:
            fn = getattr(module, name, None)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    return fn
    raise SystemExit(f"unknown job {name!r}")


def run_job(
    spark: SparkSession, job: str, data_dir: str, output: str, as_of: str | None = None, fmt: str = "parquet"
) -> str:
    """Run ``job`` over ``data_dir`` and write its result to ``output``."""
    fn = find_job(job)
    kwargs = {"as_of": as_of} if as_of and "as_of" in inspect.signature(fn).parameters else {}
    fn(spark, data_dir, **kwargs).write.mode("errorifexists").format(fmt).save(output)
    return output


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardscreen", description="Run one card-screening job.")
    parser.add_argument("job")
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each table")
    parser.add_argument("output", help="folder to write the result to; must not exist")
    parser.add_argument("--as-of", dest="as_of", help="business date YYYY-MM-DD (default: today, UTC)")
    parser.add_argument("--format", dest="fmt", default="parquet")
    args = parser.parse_args(argv)
    spark = build_session(f"cardscreen-{args.job}")
    run_job(spark, args.job, args.data_dir, args.output, args.as_of, args.fmt)


if __name__ == "__main__":
    main()
