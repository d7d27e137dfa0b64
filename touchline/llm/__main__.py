"""CLI entry point for the corpus operators: `python -m touchline.llm`."""

from touchline.llm.cli import main

if __name__ == "__main__":
    main()
