"""Entry point for ``python -m ledgersieve`` and for ``spark-submit``."""

from ledgersieve.cli import main

if __name__ == "__main__":
    main()
