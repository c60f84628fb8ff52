"""Models: typed staging views over the raw store, and the marts that consumers read."""
