"""CLI entry point for `python -m molinete` and `spark-submit`."""

from molinete.cli import main

if __name__ == "__main__":
    main()
