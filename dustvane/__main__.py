"""CLI entry point. Run ``python -m dustvane`` or pass this file to ``spark-submit``."""

from dustvane.cli import main

if __name__ == "__main__":
    main()
