"""CLI entry point for `python -m stallbook` and `spark-submit stallbook/__main__.py`."""

from stallbook.cli import main

if __name__ == "__main__":
    main()
