"""Entry point for ``python -m fleetvitals`` and ``spark-submit``."""

import sys

from fleetvitals.cli import main

sys.exit(main())
