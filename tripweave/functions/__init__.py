"""Column expressions: strict number parsing, text and Avro encodings, dates and distances."""
