"""Entry point for ``python -m rollwright`` and for spark-submit."""

from rollwright.cli import main

if __name__ == "__main__":
    main()
