"""Entry point for ``python -m tickpane`` and ``spark-submit``."""

from tickpane.cli.commands import main

if __name__ == "__main__":
    main()
