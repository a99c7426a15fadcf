"""Command-line entry point for the retrieval jobs: ``python -m nearwise <job> ...``."""

import argparse
import logging
from collections.abc import Sequence

from nearwise.config import build_session
from nearwise.jobs.attempts import EMPTY_POLICIES, retrieve_shard_by_shard
from nearwise.jobs.csv_retrieval import retrieve_csv, retrieve_csv_batches
from nearwise.jobs.table_retrieval import retrieve_table
from nearwise.sinks.csv import WRITE_MODES
from nearwise.sinks.quarantine import INVALID_POLICIES

JOBS = {
    "csv": retrieve_csv,
    "csv-batches": retrieve_csv_batches,
    "shard-by-shard": retrieve_shard_by_shard,
    "table": retrieve_table,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Omitted options fall back to the job's defaults."""
    parser = argparse.ArgumentParser(
        "nearwise", description="Find each player's nearest clubs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        location_type = "db::table" if job is retrieve_table else "folder"
        subparser = subparsers.add_parser(name, argument_default=argparse.SUPPRESS)
        subparser.add_argument("players", help=f"{location_type} of query vectors")
        subparser.add_argument("clubs", help=f"{location_type} of candidate vectors")
        subparser.add_argument("output", help=f"{location_type} for the results")
        subparser.add_argument("--nlist", type=int, help="cells to learn")
        subparser.add_argument(
            "--nprobe", type=int, help="cells that each player searches"
        )
        subparser.add_argument("--k", type=int, help="clubs per player")
        subparser.add_argument("--dim", type=int, help="components per vector")
        subparser.add_argument("--on-invalid", choices=INVALID_POLICIES)
        if job is retrieve_shard_by_shard:
            subparser.add_argument("--on-empty", choices=EMPTY_POLICIES)
        else:
            subparser.add_argument("--mode", choices=WRITE_MODES)
        if job is not retrieve_table:
            subparser.add_argument("--max-rows", type=int, help="rows per result file")

    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("nearwise").setLevel(logging.INFO)
    JOBS[options.pop("job")](build_session(), **options)


if __name__ == "__main__":
    main()
