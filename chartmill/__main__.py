"""Entry point for ``python -m chartmill`` and ``spark-submit``."""

from chartmill.cli import main

if __name__ == "__main__":
    main()
