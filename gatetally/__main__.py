"""CLI entry point for ``python -m gatetally`` and ``spark-submit``."""

from gatetally.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
