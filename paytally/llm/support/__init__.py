"""Shared utilities for corpus operators: Arrow tasks, scratch tables, words, spans and file I/O."""
