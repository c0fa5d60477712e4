"""Readers for input tables, folders of files, CSV text and ZIP archives."""
