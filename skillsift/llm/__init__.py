"""Prepare text corpora for language-model training: filtering, deduplication and tokenisation.

Nothing else in skillsift depends on this package. See ``README.md`` in this directory for usage.
"""
