"""Run a job from the command line: ``python -m tickloom JOB --data FOLDER``."""

from tickloom.cli import main

main()
