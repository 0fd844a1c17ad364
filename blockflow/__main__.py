"""Entry point for ``python -m blockflow`` and ``spark-submit``."""

from blockflow.cli import main

main()
