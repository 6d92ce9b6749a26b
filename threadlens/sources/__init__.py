"""Reading input tables and CSV exports, and storing results."""
