"""Entry point for ``python -m rxscreen`` and ``spark-submit``."""

from rxscreen.cli import main

if __name__ == "__main__":
    main()
