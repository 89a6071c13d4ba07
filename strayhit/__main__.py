"""CLI entry point for `python -m strayhit`."""

from strayhit.cli import main

if __name__ == "__main__":
    main()
