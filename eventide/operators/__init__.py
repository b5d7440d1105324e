"""DataFrame operators: ordered scans, windows, slot state, snapshots, graphs."""
