"""Column expressions for vectors and ids. All of them run in the JVM."""
