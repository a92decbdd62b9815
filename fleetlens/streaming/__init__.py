"""Incremental versions of the facts: micro-batch jobs over landed exports,
API pages and kilometre sheets, with checkpoints so a restart neither loses
nor repeats input."""
