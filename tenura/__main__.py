"""Entry point for `python -m tenura` and spark-submit."""

import sys

from tenura.cli import main

if __name__ == "__main__":
    sys.exit(main())
