"""Readers for delivered line tables and raw text folders, and helpers for output folders."""
