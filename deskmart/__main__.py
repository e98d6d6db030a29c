"""CLI entry point for `python -m deskmart` and spark-submit."""

from deskmart.cli import main

if __name__ == "__main__":
    main()
