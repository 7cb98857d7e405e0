"""Multi-step jobs: build, replay, the quality-gated transform, and the end-to-end pipeline."""
