"""Entry point for ``python -m specloom`` and ``spark-submit``."""

from specloom.cli import main

if __name__ == "__main__":
    main()
