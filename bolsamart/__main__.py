"""CLI entry point for `python -m bolsamart` and spark-submit."""

from bolsamart.cli import main

if __name__ == "__main__":
    main()
