"""Column expressions shared by all jobs. Each one is evaluated inside the JVM."""
