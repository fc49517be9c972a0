"""I/O for CSV exports, delivered files, tables, reports and scratch space."""
