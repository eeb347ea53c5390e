"""Run a job with ``python -m simtally``, or by passing this file to ``spark-submit``."""

from simtally.cli import main

if __name__ == "__main__":
    main()
