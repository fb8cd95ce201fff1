"""Entry point for ``python -m vitalake`` and ``spark-submit``."""

from vitalake.cli import main

if __name__ == "__main__":
    main()
