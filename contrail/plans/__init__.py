"""End-to-end batch jobs: each reads its inputs, writes its outputs and returns a result."""
