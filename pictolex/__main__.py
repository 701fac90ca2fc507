"""CLI entry point. Run ``python -m pictolex <command>`` or pass this file to ``spark-submit``."""

import sys

from pictolex.cli import main

if __name__ == "__main__":
    sys.exit(main())
