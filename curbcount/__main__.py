"""Entry point for ``python -m curbcount`` and ``spark-submit``."""

from curbcount.cli import main

if __name__ == "__main__":
    main()
