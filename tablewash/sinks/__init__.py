"""Output sinks: catalog tables, database tables and typed files."""
