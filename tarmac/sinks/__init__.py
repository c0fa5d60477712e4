"""Output sinks: keyed tables, message logs and report folders."""
