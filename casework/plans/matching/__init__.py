"""Match requests to violations recorded later at the same property."""
