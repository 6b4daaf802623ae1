"""Normalised catalog of objects to migrate, derived from the source data dictionaries.

Every relation starts with ``source_id``, so one run can cover multiple databases. Identifiers keep
their source spelling and are matched exactly, within a single source only.
"""
