"""CLI entry point for ``python -m carelake`` and ``spark-submit``."""

from carelake.cli import main

if __name__ == "__main__":
    main()
