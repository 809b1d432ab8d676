"""Readers for the month-end tables and writers for results."""
