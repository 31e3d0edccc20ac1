"""``python -m evotrace``: the command line."""

import sys

from evotrace.cli import main

sys.exit(main())
