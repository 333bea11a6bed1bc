"""Entry point for ``python -m footfall``. This file can also be passed to ``spark-submit``."""

from footfall.cli import main

if __name__ == "__main__":
    main()
