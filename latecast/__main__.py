"""Entry point for ``python -m latecast`` and for ``spark-submit``."""

import sys

from latecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
