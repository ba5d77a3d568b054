"""Entry point for corpus jobs: ``python -m rxscreen.llm JOB ...``."""

from rxscreen import llm
from rxscreen.cli import main
from rxscreen.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs], package=llm)
