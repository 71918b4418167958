"""Quality control for spatial-transcriptomics experiments, as Spark jobs.

Every operator is a DataFrame-to-DataFrame function that works on any number of
experiments at once: catalog building from folder names and run summaries,
molecule filtering and counting, tile-based tissue regions, a fill-only history
tracker, and per-species density curves that place each experiment in its
cohort.
"""

__version__ = "0.1.0"
