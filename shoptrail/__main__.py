"""CLI entry point for ``python -m shoptrail`` and ``spark-submit``."""

from shoptrail.cli import main

if __name__ == "__main__":
    main()
