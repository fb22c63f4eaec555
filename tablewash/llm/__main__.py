"""Corpus CLI entry point for `python -m tablewash.llm` and `spark-submit`."""

from tablewash.llm.cli import main

if __name__ == "__main__":
    main()
