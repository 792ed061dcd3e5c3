"""Entry point for ``python -m meterproof`` and for ``spark-submit``."""

from meterproof.cli import main

if __name__ == "__main__":
    main()
