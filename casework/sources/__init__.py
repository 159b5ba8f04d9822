"""I/O for input files, remote services and warehouse tables."""
