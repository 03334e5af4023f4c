"""End-to-end jobs.  Each public job takes ``(spark, data_dir)``, reads the staged tables
below ``data_dir`` and returns its result as a DataFrame; jobs with side effects (slices,
exports, manifests) write below a fresh folder of the session's checkpoint root."""
