"""Jobs that combine sources and operators to write tables, files and reports."""
