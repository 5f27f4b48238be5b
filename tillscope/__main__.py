"""Entry point for `python -m tillscope` and spark-submit."""

import sys

from tillscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
