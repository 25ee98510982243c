"""CLI entry point: ``python -m cardloom.llm JOB SOURCE_DIR [options]``."""

from cardloom.cli import main
from cardloom.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
