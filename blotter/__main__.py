"""Run the command-line jobs: `python -m blotter --help`."""

import sys

from blotter.cli import main

sys.exit(main())
