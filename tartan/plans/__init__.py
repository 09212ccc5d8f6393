"""End-to-end jobs: each reads its input, runs operators or training, and writes its results to one output folder."""
