"""Whole flows built from the operators, and one job per published query."""
