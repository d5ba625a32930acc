"""Readers for delivered line tables and text files, and writers for reports and tables."""
