"""Run a corpus job with ``python -m riskframe.llm``."""

from riskframe.cli import main
from riskframe.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
