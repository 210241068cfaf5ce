"""Entry point for ``python -m yearwise`` and ``spark-submit``."""

from yearwise.cli import main

if __name__ == "__main__":
    main()
