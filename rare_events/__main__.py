"""Entry point for `python -m rare_events` and for spark-submit."""

from rare_events.cli import main

if __name__ == "__main__":
    main()
