"""Analytical reports on loaded trips that supplement the two summary tables."""
