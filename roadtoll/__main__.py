"""CLI entry point for ``python -m roadtoll`` and ``spark-submit``."""

import sys

from roadtoll.cli import main

sys.exit(main())
