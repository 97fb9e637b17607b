"""Whole jobs: the table build, scoped analyses, merges and runnable entry points."""
