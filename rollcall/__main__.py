"""Entry point for ``python -m rollcall`` and for ``spark-submit``."""

from rollcall.cli import main

raise SystemExit(main())
