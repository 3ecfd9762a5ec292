"""Entry point for ``python -m tiercast`` and for spark-submit."""

from tiercast.cli import main

if __name__ == "__main__":
    main()
