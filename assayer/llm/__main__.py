"""CLI entry point for the corpus jobs, e.g. `python -m assayer.llm list`."""

from assayer.cli import main
from assayer.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
