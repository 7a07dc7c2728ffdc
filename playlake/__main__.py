"""Run with `python -m playlake`, or pass this file to spark-submit."""

from playlake.cli import main

if __name__ == "__main__":
    main()
