"""CLI entry point for ``python -m scenecat`` and ``spark-submit``."""

import sys

from scenecat.cli import main

sys.exit(main())
