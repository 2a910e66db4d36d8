"""CLI entry point: `python -m obsforge.llm <query> --tables <folder> [--save <folder>]`."""

import sys

from obsforge.cli import main, get_public_functions
from obsforge.llm import queries

sys.exit(main(offered=get_public_functions(queries)))
