"""Run one corpus job: `python -m roadlens.llm --help`."""

import argparse

from roadlens.llm import jobs
from roadlens.session import start_session

_JOBS = (
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.language_model_scores,
    jobs.url_verdicts,
    jobs.exact_copies,
    jobs.near_duplicate_groups,
    jobs.document_fingerprints,
    jobs.repeated_passages,
    jobs.repeated_bytes,
    jobs.phrase_collocations,
    jobs.conversation_prefixes,
    jobs.source_mix,
    jobs.piece_ids,
)


def main() -> None:
    jobs_by_name = {job.__name__: job for job in _JOBS}
    parser = argparse.ArgumentParser(
        prog="roadlens.llm", description="Run one corpus job."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("input", help="folder with the input tables")
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args()
    jobs_by_name[args.job](start_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
