"""Export selections as JSON and zip archives, and reload exported data."""
