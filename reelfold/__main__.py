"""Entry point for ``python -m reelfold``."""

from reelfold.cli import main

main()
