"""Readers and writers: tick and bar tables, the versioned snapshot store,
CSV export and feed files."""
