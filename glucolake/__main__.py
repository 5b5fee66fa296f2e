"""Entry point for ``python -m glucolake`` and spark-submit."""

from glucolake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
