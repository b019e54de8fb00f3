"""Entry point for ``python -m shelftrace`` and for ``spark-submit``."""

import sys

from shelftrace.cli import main

sys.exit(main())
