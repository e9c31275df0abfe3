"""Text corpus preprocessing for language model training.

There are two types of operator.

* Row operators add columns to their input. An added column replaces an input column of the same
  name, all other columns pass through, and duplicate rows are preserved.
* Corpus operators compare documents with each other and return rows keyed by ``doc_id``. They
  read only the integer id and the text. Rows with a null id are ignored, and rows sharing an id
  are deduplicated, keeping the maximum text value.

Both types treat null text as empty, decode invalid UTF-8 bytes as U+FFFD, process text of any
length without truncation, and return an empty result with the usual schema for empty input.
"""
