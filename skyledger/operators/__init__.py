"""Generic DataFrame operators with no aviation-specific logic. Each stays parallel under heavy key skew."""
