"""Monthly traffic filings: yearly file merging, aircraft decoding, and route and market statistics."""
