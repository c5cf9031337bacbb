"""Entry point for ``python -m paytally`` and ``spark-submit``."""

from paytally.cli import main

if __name__ == "__main__":
    main()
