"""Command-line interface: `python -m chatsteward.llm JOB --source FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from chatsteward.llm import queries
from chatsteward.session import build_session

JOBS = (
    queries.cotrained_quality,
    queries.host_rule_verdicts,
    queries.compression_languages,
    queries.maxent_scores,
    queries.simhash_groups,
    queries.benchmark_contamination,
    queries.personal_data_spans,
    queries.huffman_token_files,
    queries.packed_pieces,
    queries.chat_texts,
    queries.chat_text_digests,
    queries.top_inner_products,
    queries.conversation_repairs,
    queries.variant_groups,
)
_OPTIONS = {
    "target": "new folder for the token files",
    "tokenizer_dir": "by default, $TOKENIZER_DIR",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chatsteward.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--source", required=True, help="folder of the corpus tables"
        )
        job_parser.add_argument(
            "--output",
            help="new folder for the result, as Parquet; without it, some rows are shown",
        )
        for option in _OPTIONS.keys() & inspect.signature(job).parameters.keys():
            job_parser.add_argument(
                f"--{option.replace('_', '-')}", help=_OPTIONS[option]
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
