"""Entry point for `python -m folioflow` and `spark-submit`."""

from folioflow.cli import main

if __name__ == "__main__":
    main()
