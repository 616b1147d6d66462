"""DataFrame-to-DataFrame operators of the pipeline: loads, audits, reports, graphs and sketches."""
