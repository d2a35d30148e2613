"""DataFrame -> DataFrame operators over listing lines, parsed listings, lookups and events."""
