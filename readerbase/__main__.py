"""Entry point for ``python -m readerbase``."""

import sys

from readerbase.cli import main

sys.exit(main())
