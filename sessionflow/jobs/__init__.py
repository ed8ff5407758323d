"""Batch jobs that turn raw files into result tables: preprocess, train, report, charts, analysis."""
