"""Entry point for ``python -m aftercare`` and ``spark-submit``."""

import sys

from aftercare.cli import main

if __name__ == "__main__":
    sys.exit(main())
