"""Individual steps of the core jobs, runnable in isolation to inspect how each one transforms its input."""
