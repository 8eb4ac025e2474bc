"""Column-expression helpers. Everything here builds JVM-side expressions; nothing runs in Python per row."""
