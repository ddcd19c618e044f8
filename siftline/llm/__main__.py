"""CLI entry point for the corpus operators: ``python -m siftline.llm``."""

import sys

from siftline.llm.cli import main

sys.exit(main())
