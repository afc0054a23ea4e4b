"""Readers for export tables and raw workbook cells."""
