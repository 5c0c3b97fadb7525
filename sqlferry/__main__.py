"""Entry point for ``python -m sqlferry`` and ``spark-submit``."""

from sqlferry.cli import main

if __name__ == "__main__":
    main()
