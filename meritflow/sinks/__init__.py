"""Output sinks for named CSV sheets and timestamped JSON."""
