"""Entry point for `python -m quotelake` and `spark-submit`."""

from quotelake.cli import main

if __name__ == "__main__":
    main()
