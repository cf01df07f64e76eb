"""CLI entry point for `python -m assayer` and `spark-submit`."""

from assayer.cli import main

if __name__ == "__main__":
    main()
