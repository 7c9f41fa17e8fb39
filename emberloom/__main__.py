"""Entry point for ``python -m emberloom`` and ``spark-submit``."""

from emberloom.cli import main

if __name__ == "__main__":
    main()
