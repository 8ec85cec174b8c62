"""Run ``python -m specloom.llm --help`` for the corpus jobs."""

from specloom.cli import main
from specloom.llm import jobs
from specloom.registry import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
