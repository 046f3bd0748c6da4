"""Models and jobs: staging views, marts, quality reports, analyses and the refresh."""
