"""Entry point for ``python -m threadlens`` and for spark-submit."""

from threadlens.cli import main

if __name__ == "__main__":
    main()
