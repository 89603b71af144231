"""CLI entry point for `python -m logweir` and `spark-submit logweir/__main__.py`."""

from logweir.cli import main

if __name__ == "__main__":
    main()
