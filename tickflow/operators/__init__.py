"""DataFrame-to-DataFrame operators of the pipeline, shared by batch and streaming jobs."""
