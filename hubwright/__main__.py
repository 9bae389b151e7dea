"""Entry point for `python -m hubwright` and for spark-submit."""

from hubwright.cli import main

if __name__ == "__main__":
    main()
