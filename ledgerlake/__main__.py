"""CLI entry point: ``python -m ledgerlake``."""

from ledgerlake.cli import main

if __name__ == "__main__":
    main()
