"""Entry point for ``python -m glucolake.llm`` and spark-submit."""

from glucolake.llm.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
