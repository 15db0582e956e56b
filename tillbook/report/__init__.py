"""Outputs of a report run: tables, report page, run log and manifest."""
