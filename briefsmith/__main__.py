"""Entry point for `python -m briefsmith` and for spark-submit."""

import sys

from briefsmith.cli import main

sys.exit(main())
