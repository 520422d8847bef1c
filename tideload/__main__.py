"""CLI entry point for `python -m tideload`."""

import sys

from tideload.cli import main

sys.exit(main())
