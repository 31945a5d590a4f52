"""Entry point for ``python -m tripledger`` and ``spark-submit``."""

import sys

from tripledger.cli import main

sys.exit(main())
