"""Entry point for ``python -m claque`` and ``spark-submit``."""

import sys

from claque.cli import main

sys.exit(main())
