"""Entry point for ``python -m traitmill`` and application file for ``spark-submit``."""

import sys

from traitmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
