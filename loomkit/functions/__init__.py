"""Column-expression helpers (JVM-side, whole-stage code generation)."""
