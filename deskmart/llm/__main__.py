"""CLI entry point for `python -m deskmart.llm` and spark-submit."""

from deskmart.llm.cli import main

if __name__ == "__main__":
    main()
