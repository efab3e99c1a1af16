"""Command-line entry point: ``python -m fareweather.llm QUERY FOLDER [options]``."""

import sys

from fareweather import cli
from fareweather.llm import queries

COMMANDS = {
    query.__name__: query
    for query in (
        queries.toxicity_scores,
        queries.fertility_verdicts,
        queries.importance_sample,
        queries.near_duplicate_groups,
        queries.repeated_span_removal,
        queries.source_mix,
        queries.packed_pieces,
    )
}

if __name__ == "__main__":
    sys.exit(cli.main(commands=COMMANDS))
