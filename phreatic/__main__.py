"""CLI entry point for ``python -m phreatic`` and ``spark-submit``."""

from phreatic.cli import main

if __name__ == "__main__":
    main()
