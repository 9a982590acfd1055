"""Models that impute missing values from the rest of the catalogue. No tables are modified."""
