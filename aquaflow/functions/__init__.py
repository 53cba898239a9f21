"""Column expressions shared by the jobs: time arithmetic, labels, texts."""
