from cutline.cli import main
from cutline.llm.queries import JOBS

main(jobs=JOBS)
