"""Entry point for `python -m taxaledger` and for spark-submit."""

from taxaledger.cli import main

if __name__ == "__main__":
    main()
