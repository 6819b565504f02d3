"""MLlib models for salary and job type. Each is a ``PipelineModel`` that scores curated rows directly."""
