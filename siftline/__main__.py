"""CLI entry point for ``python -m siftline`` and ``spark-submit siftline/__main__.py``."""

import sys

from siftline.cli import main

sys.exit(main())
