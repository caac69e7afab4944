"""CLI entry point. Run ``python -m firmlake --help`` for usage."""

from firmlake.cli import main

if __name__ == "__main__":
    main()
