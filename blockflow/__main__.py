"""CLI entry point for `python -m blockflow`."""

from blockflow.cli import main

main()
