"""The ranking pipeline, its stages, and alternative methods for scoring a cohort."""
