"""Column-expression builders (no UDFs): JSON event parsing and geometry."""
