"""Reading landing files and writing lake zones, quarantine files, reports and catalog tables."""
