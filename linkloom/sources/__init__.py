"""Sources and sinks: input tables, text formats, working folders and upsert tables."""
