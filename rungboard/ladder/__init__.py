"""Ladder business logic, implemented as DataFrame transformations."""
