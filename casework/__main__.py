"""Entry point for ``python -m casework`` and ``spark-submit``."""

from casework.cli import main

if __name__ == "__main__":
    main()
