"""Entry point for ``python -m meterproof.llm`` and ``spark-submit``."""

from meterproof.llm.cli import main

if __name__ == "__main__":
    main()
