"""CLI entry point. Run `python -m emberline`, or pass this file to spark-submit."""

from emberline.cli import main

main()
