"""Run a corpus job with `python -m streamtables.llm`."""

from streamtables.cli import main
from streamtables.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
