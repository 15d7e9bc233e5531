"""End-to-end jobs: training, scoring and the analytic queries over the car tables."""
