"""Entry point for ``python -m starlens`` and ``spark-submit``."""

import sys

from starlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
