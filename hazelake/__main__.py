"""Run with `python -m hazelake`, or pass this file to spark-submit."""

from hazelake.cli.parser import main

if __name__ == "__main__":
    main()
