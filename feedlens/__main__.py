"""Entry point for ``python -m feedlens`` and ``spark-submit``."""

from feedlens.cli import main

if __name__ == "__main__":
    main()
