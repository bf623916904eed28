"""Reusable column expressions and DataFrame idioms."""
