"""CLI entry point for ``python -m sessionflow`` and ``spark-submit``."""

from sessionflow.cli import main

if __name__ == "__main__":
    main()
