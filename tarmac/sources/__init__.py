"""Reading raw tables and landed JSON files, and storing results as tables."""
