"""Operators that prepare a text corpus for training a language model."""

from vacancymill.operators.workers import register_module_by_value

register_module_by_value(__name__)
