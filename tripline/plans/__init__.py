"""End-to-end batch jobs and reports over folders of input tables."""
