"""Entry point for ``python -m reloadable`` and ``spark-submit``."""

import sys

from reloadable.cli import main

sys.exit(main())
