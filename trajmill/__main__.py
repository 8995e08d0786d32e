"""Entry point for ``python -m trajmill``. This file can also be passed to ``spark-submit``."""

import sys

from trajmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
