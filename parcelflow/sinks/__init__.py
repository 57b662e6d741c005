"""Writers at the edge of the pipelines: tables, databases, statement files."""
