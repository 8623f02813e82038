"""Entry point for ``python -m fabpulse`` and ``spark-submit``."""

from fabpulse.cli import main

if __name__ == "__main__":
    main()
