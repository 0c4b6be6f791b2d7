"""Run one operator over a whole table. See ``python -m ridelake.llm --help``."""

from ridelake.llm.cli import main

if __name__ == "__main__":
    main()
