"""Path resolution for the vocabulary files of public tokenizers."""

import os


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver opens the file. Its contents are broadcast to the executors.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
