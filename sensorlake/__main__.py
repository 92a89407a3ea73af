"""Entry point for ``python -m sensorlake``; can also be passed to ``spark-submit``."""

import sys

from sensorlake.cli import main

sys.exit(main())
