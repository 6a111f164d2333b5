"""Entry point for `python -m pulseloom` and `spark-submit`."""

from pulseloom.cli import main

if __name__ == "__main__":
    main()
