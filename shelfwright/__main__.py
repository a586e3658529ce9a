"""Entry point for `python -m shelfwright` and `spark-submit`."""

from shelfwright.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
