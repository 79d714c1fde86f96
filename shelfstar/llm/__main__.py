"""Run a corpus job from the command line: ``python -m shelfstar.llm JOB DATA_DIR``."""

from shelfstar.cli import get_module_jobs, main
from shelfstar.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
