"""Input tables, stored tables and export files."""
