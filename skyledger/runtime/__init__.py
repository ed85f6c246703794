"""What every job needs from the cluster: a session, its file system, shared working space and row counts."""
