"""CLI entry point: `python -m reelspark.llm <query> <data folder> [options]`."""

from reelspark.cli import main
from reelspark.llm import queries

CLI_QUERIES = (
    queries.url_verdicts,
    queries.page_texts,
    queries.quality_verdicts,
    queries.personal_data_spans,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.repeated_strings,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.token_checksums,
)

main(offered={query.__name__: query for query in CLI_QUERIES})
