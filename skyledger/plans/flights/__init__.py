"""On-time record processing: loading and repairing extracts, assigning aircraft, and converting records to legs."""
