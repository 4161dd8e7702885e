"""CLI entry point. Run ``python -m marketlake.llm COMMAND`` or ``spark-submit`` this file."""

import sys

from marketlake.llm.cli import main

sys.exit(main())
