"""Entry point for ``python -m shiftgauge`` and ``spark-submit``."""

from shiftgauge.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
