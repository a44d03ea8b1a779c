"""CLI entry point for ``python -m botsieve`` and ``spark-submit botsieve/__main__.py``."""

from botsieve.cli import main

if __name__ == "__main__":
    main()
