"""Entry point for ``python -m fleetvitals.llm`` and ``spark-submit``."""

from fleetvitals.llm.cli import main

main()
