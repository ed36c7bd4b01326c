"""CLI entry point for ``python -m overpaint`` and ``spark-submit``."""

from overpaint.cli import main

if __name__ == "__main__":
    main()
