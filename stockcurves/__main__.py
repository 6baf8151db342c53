"""Entry point for ``python -m stockcurves``. Can also be passed to ``spark-submit``."""

import sys

from stockcurves.cli import main

sys.exit(main())
