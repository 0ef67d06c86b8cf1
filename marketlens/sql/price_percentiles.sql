SELECT p01, p99 FROM bounds
