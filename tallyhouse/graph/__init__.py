"""Iterative algorithms on the account graph."""
