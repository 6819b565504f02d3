"""Entry point for ``python -m offerlake`` and ``spark-submit``."""

from offerlake.cli import main

if __name__ == "__main__":
    main()
