"""On-time performance and airport operations metrics, computed from flight legs."""
