"""Run one corpus report from the command line: `python -m cardiomill.llm JOB DATA_DIR [--output DIR]`."""

from cardiomill.__main__ import find_jobs, main
from cardiomill.llm import queries

if __name__ == "__main__":
    main(jobs=find_jobs([queries]))
