"""CLI entry point that adds the corpus jobs: ``python -m linemill.llm JOB INPUT... OUTPUT``."""

import sys
from importlib import import_module

from linemill.jobs.launcher import main

if __name__ == "__main__":
    import_module("linemill.llm.jobs")
    sys.exit(main())
