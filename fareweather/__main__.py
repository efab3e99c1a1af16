"""Entry point for ``python -m fareweather`` and for ``spark-submit``."""

import sys

from fareweather.cli import main

if __name__ == "__main__":
    sys.exit(main())
