"""CLI entry point for `python -m coldcount` and `spark-submit`."""

from coldcount.cli import main

if __name__ == "__main__":
    main()
