"""Operators that turn a crawled text corpus into language-model training data."""

from playmetrics.session import ship_with_tasks

ship_with_tasks(__name__)
