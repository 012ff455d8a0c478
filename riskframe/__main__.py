"""Run with ``python -m riskframe``, or pass this file to ``spark-submit``."""

from riskframe.cli import main

if __name__ == "__main__":
    main()
