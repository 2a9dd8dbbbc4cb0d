"""Command-line entry point."""

from scholarweave.cli import main

if __name__ == "__main__":
    main()
