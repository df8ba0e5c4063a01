"""Quality measures, cleanup jobs, step pipelines and reports built from the operators."""
