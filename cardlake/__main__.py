"""Entry point for `python -m cardlake` and `spark-submit`."""

import sys

from cardlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
