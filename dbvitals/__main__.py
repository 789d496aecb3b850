"""Entry point for python -m dbvitals and for spark-submit."""

from dbvitals.cli import main

if __name__ == "__main__":
    main()
