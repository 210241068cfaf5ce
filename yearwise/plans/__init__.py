"""Batch jobs: each takes its inputs and a target folder and publishes its outputs there."""
