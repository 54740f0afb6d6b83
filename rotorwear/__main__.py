"""Entry point for ``python -m rotorwear`` and ``spark-submit``."""

from rotorwear.cli import main

if __name__ == "__main__":
    main()
