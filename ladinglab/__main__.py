"""Entry point for `python -m ladinglab` and `spark-submit`."""

from ladinglab.cli import main

if __name__ == "__main__":
    main()
