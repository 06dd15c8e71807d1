"""Run corpus jobs from the command line: ``python -m tickloom.llm --help``."""

from tickloom.cli import discover_jobs, main
from tickloom.llm import queries

main(
    available={
        name: job
        for name, job in discover_jobs(queries).items()
        if not name.startswith("read_")
    }
)
