"""Entry point for ``python -m tagloom`` and for ``spark-submit``."""

from tagloom.cli import main

main()
