"""Multi-section reports, screens and the jobs that change storage."""
