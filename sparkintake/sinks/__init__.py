"""Writers for tables, reports and exported files."""
