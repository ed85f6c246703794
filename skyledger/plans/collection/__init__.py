"""Position snapshot collection from a tracking service: planning requests, sending them and storing the responses."""
