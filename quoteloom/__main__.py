"""Entry point for `python -m quoteloom` and `spark-submit`."""

from quoteloom.cli import main

if __name__ == "__main__":
    main()
