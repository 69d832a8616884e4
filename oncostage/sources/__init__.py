"""Readers and writers: input tables, landing folders, cohort files, result CSVs and published tables."""
