"""Readers for the intake tables, the landing folder and relational databases."""
