"""CLI entry point for ``python -m cardloom`` and ``spark-submit``."""

from cardloom.cli import main

if __name__ == "__main__":
    main()
