"""CLI entry point for ``python -m formwide`` and ``spark-submit``."""

from formwide.cli import main

if __name__ == "__main__":
    main()
