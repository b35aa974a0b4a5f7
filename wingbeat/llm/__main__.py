"""Entry point for ``python -m wingbeat.llm`` and ``spark-submit``."""

from wingbeat.llm.cli import main

if __name__ == "__main__":
    main()
