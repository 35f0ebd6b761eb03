"""Entry point for `python -m parcelspec` and `spark-submit`."""

from parcelspec.cli import main

if __name__ == "__main__":
    main()
