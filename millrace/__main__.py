"""Entry point for running a job with ``python -m millrace`` or by passing this file to ``spark-submit``."""

from millrace.cli import main

if __name__ == "__main__":
    main()
