"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; :mod:`fleetcast.llm.jobs`
applies them to whole tables.  The rest of the library does not depend on this
package.
"""
