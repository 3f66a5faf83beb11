"""Run `python -m bankstrata --help`."""

from bankstrata.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
