"""Column expressions shared by the operators and plans (all JVM-side built-ins)."""
