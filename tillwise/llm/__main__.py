"""Command-line interface for corpus jobs: ``python -m tillwise.llm <job> <folder> [options]``."""

from collections.abc import Sequence

from tillwise import cli
from tillwise.llm import jobs

JOBS = (
    jobs.quality_audit,
    jobs.line_dedup_audit,
    jobs.near_duplicate_classes,
    jobs.substring_dedup_audit,
    jobs.contamination_audit,
    jobs.tokenized_documents,
    jobs.shard_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    cli.run_job("tillwise.llm", {job.__name__: job for job in JOBS}, argv)


if __name__ == "__main__":
    main()
