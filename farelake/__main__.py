"""Entry point for `python -m farelake`."""

import sys

from farelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
