"""Operators for preparing training text: each module holds one operator, and
:mod:`courtline.llm.jobs` applies them to whole tables."""
