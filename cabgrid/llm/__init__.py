"""Operators that prepare a text corpus and its embeddings for training language models."""

from cabgrid.session import ship_modules_with_tasks

ship_modules_with_tasks(__name__)
