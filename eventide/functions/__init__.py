"""Column-level functions: text, codecs and message formats (all JVM-side)."""
