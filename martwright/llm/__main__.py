"""Command-line entry point for the corpus jobs: ``python -m martwright.llm JOB SOURCE [--save FOLDER] ...``."""

from martwright.cli import main
from martwright.llm import queries

if __name__ == "__main__":
    main(offered=queries)
