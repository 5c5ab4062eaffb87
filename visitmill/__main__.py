"""Entry point for ``python -m visitmill`` and ``spark-submit``."""

import sys

from visitmill.cli import main

sys.exit(main())
