"""Run a corpus query on a data folder and write its result as Parquet."""

from argparse import ArgumentParser

from starlens.llm import queries
from starlens.session import session_builder

QUERIES = (
    queries.document_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.deduplicated_lines,
    queries.near_duplicate_components,
    queries.benchmark_overlap,
    queries.byte_pair_round_trip,
    queries.token_file_index,
)


def main() -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(prog="python -m starlens.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("folder", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    queries_by_name[args.query](
        session_builder().getOrCreate(), args.folder
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
