"""``python -m linefold``: run a job over a folder of tables."""

import sys

from linefold.cli import main

sys.exit(main())
