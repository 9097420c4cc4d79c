"""The warehouse's jobs and reports as DataFrame-to-DataFrame functions."""
