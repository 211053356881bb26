"""Column expressions shared by operators and jobs. All of them run in the JVM."""
