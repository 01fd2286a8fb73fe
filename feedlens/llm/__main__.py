"""Command-line entry point for the corpus jobs: ``python -m feedlens.llm``."""

from feedlens.cli import discover_jobs, main
from feedlens.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
