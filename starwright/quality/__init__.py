"""Declarative data quality rules, with reports, violation lists, a quality gate and quarantine."""
