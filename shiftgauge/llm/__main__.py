"""Entry point for running the corpus operators with ``python -m shiftgauge.llm``."""

from shiftgauge.llm.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
