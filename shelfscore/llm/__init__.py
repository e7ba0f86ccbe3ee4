"""Operators that prepare text corpora for language-model training.

Each operator takes and returns DataFrames; ``shelfscore.llm.queries`` applies them to stored
tables. Nothing else in the library depends on this package.
"""

from shelfscore.session import register_module_by_value

register_module_by_value(__name__)
