"""Command-line interface: `python -m rare_events.llm <job> --data-dir <folder>`."""

from rare_events.cli import main
from rare_events.llm.jobs import JOBS

if __name__ == "__main__":
    main(only=JOBS)
