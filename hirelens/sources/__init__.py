"""Reading and writing tables: declared schemas (`schemas`), the schema-checked
reader (`catalog`) and versioned report tables (`tables`)."""
