"""Entry point for ``python -m gelsieve`` and for spark-submit."""

from gelsieve.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
