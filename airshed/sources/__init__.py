"""Data sources and sinks: tables, topics, zones, the catalog and working folders."""
