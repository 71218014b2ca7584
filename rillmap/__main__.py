"""Entry point for `python -m rillmap` and `spark-submit`."""

import sys

from rillmap.cli import main

sys.exit(main())
