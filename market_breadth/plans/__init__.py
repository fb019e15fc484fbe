"""Chains from raw lines to answers, and the jobs that save, resume and report them."""
