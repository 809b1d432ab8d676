"""Entry point for `python -m pointmill` and for `spark-submit`."""

from pointmill.cli import main

if __name__ == "__main__":
    main()
