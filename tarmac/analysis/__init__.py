"""Read-only reports, audits and models over the feed and the lookup table."""
