"""Column expressions for text, money and time. All of them run inside the JVM."""
