"""Entry point for ``python -m cohortvalue`` and for ``spark-submit``."""

from cohortvalue.cli import main

if __name__ == "__main__":
    main()
