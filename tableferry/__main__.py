"""Entry point for ``python -m tableferry`` and ``spark-submit tableferry/__main__.py``."""

from tableferry.cli import main

main()
