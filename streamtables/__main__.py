"""Entry point for `python -m streamtables` and for spark-submit."""

from streamtables.cli import main

if __name__ == "__main__":
    main()
