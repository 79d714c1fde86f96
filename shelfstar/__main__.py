"""Entry point for ``python -m shelfstar`` and for ``spark-submit``."""

from shelfstar.cli import main

if __name__ == "__main__":
    main()
