"""Entry point for the corpus jobs: ``python -m threadlens.llm JOB DATA_DIR OUT_DIR``."""

from threadlens.cli import main
from threadlens.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
