"""Filter, deduplicate, convert, merge and profile the records in the position archive."""
