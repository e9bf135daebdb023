"""Column expressions shared by the lake's jobs; all run inside the JVM."""
