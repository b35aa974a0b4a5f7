"""Entry point for ``python -m wingbeat`` and ``spark-submit``."""

from wingbeat.cli import main

if __name__ == "__main__":
    main()
