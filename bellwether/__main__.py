"""Entry point for ``python -m bellwether`` and ``spark-submit``."""

from bellwether.cli import main

if __name__ == "__main__":
    main()
