"""CLI entry point. Run with ``python -m cartlake`` or pass this file to ``spark-submit``."""

from cartlake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
