"""Entry point for `python -m gatelog` and spark-submit."""

import sys

from gatelog.cli import main

if __name__ == "__main__":
    sys.exit(main())
