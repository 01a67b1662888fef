"""Entry point for ``python -m erario`` and ``spark-submit``."""

import sys

from erario.cli import main

if __name__ == "__main__":
    sys.exit(main())
