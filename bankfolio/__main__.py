"""Entry point of `python -m bankfolio` and `spark-submit bankfolio/__main__.py`."""

import sys

from bankfolio.cli import main

if __name__ == "__main__":
    sys.exit(main())
