"""Entry point for ``python -m tickpane.llm`` and ``spark-submit``."""

from tickpane.llm.commands import main

if __name__ == "__main__":
    main()
