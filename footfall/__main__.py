"""CLI entry point for ``python -m footfall`` and ``spark-submit``."""

from footfall.cli import main

main()
