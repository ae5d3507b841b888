"""CLI entry point for `python -m rotorwake` and `spark-submit`."""

from rotorwake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
