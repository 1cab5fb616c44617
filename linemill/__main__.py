"""Command line entry point: ``python -m linemill JOB INPUT... OUTPUT``."""

import sys

from linemill.jobs.launcher import main

if __name__ == "__main__":
    sys.exit(main())
