"""Run one corpus job and save its result: ``python -m slotcast.llm JOB --data FOLDER --out FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from slotcast.llm import jobs
from slotcast.session import build_session
from slotcast.sources.storage import save_table, scratch_scope

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.repetition_report,
        jobs.quality_scores,
        jobs.near_duplicate_report,
        jobs.secret_report,
        jobs.encoding_digests,
        jobs.packing_manifest,
        jobs.chat_examples,
        jobs.shard_manifest,
        jobs.nearest_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to the Parquet table ``<out>/<job>``."""
    job_help = "\n".join(
        f"{name:22} {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "slotcast.llm", epilog=job_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--out", required=True, help="folder to write to")
    parser.add_argument("--master", help="Spark master, if not started by spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    args = parser.parse_args(argv)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    with scratch_scope(spark):
        save_table(JOBS[args.job](spark, args.data), f"{args.out}/{args.job}").show()


if __name__ == "__main__":
    main()
