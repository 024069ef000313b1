"""Command-line entry point."""

from kinemill.cli import main

if __name__ == "__main__":
    main()
