"""End-to-end runs: load both feeds, resolve addresses, count later violations and report."""
