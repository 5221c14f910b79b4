"""Operators that turn a raw text corpus into training data for a language model.

A document table requires `doc_id` (an integer) and `text` columns. Operators that return documents
pass all other columns through, but overwrite any that share a name with an output column.
"""

from gustlake.session import ship_module_with_tasks

ship_module_with_tasks(__name__)
