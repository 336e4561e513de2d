"""Jobs over the legacy exports.

Each job has a DataFrame-level function that takes input frames, and a
function of ``(spark, source_dir)`` that reads the exported tables of a source
folder and returns the result frame.
"""
