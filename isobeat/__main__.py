"""CLI entry point, also used as the spark-submit application file."""

from isobeat.cli import main

if __name__ == "__main__":
    main()
