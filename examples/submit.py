"""CLI entry point for ``spark-submit``, which requires a script file: spark-submit submit.py run LANDING ..."""

from stayflow.cli import main

if __name__ == "__main__":
    main()
