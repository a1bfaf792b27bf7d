"""Readers for corpus tables, queries, binary files and parameter tables."""
