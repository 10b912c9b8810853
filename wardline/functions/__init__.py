"""Column expressions for feed value parsing, date arithmetic and JSON documents."""
